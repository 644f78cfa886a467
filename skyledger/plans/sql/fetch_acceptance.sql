SELECT * FROM fetch_status
