"""skyledger: a Spark-native launch-history reporting job.

Raw JSON feed elements are validated, upserted by key into raw tables, projected into strictly typed
tables, joined to their dimensions and summarised into success-rate reports that are published only
after data-quality checks pass. Every step is a DataFrame function, so each layer can run alone or as
part of the daily job in :mod:`skyledger.plans.medallion`.
"""

from skyledger.session import configure, storage_root

__all__ = ["configure", "storage_root"]
