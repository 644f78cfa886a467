"""Text normalisation that Spark has no built-in for (Unicode NFKC and full case folding)."""


from pyspark.sql import Column
from pyspark.sql import functions as F


def normalized_name(col):
    """NFKC, trimmed, inner white space collapsed to one space, then fully case-folded.

    Arrow-batched, so a batch of names crosses to Python at once rather than row by row. The
    per-value helper is defined here so that it travels to the Python workers by value.
    """
    import pandas as pd

    def normalize(text):
        import unicodedata

        if text is None:
            return None
        return " ".join(unicodedata.normalize("NFKC", text).split()).casefold()

    def batch(names: pd.Series) -> pd.Series:
        return names.map(normalize)

    udf = F.pandas_udf(batch, "string")
    return udf(F.col(col) if isinstance(col, str) else col)
