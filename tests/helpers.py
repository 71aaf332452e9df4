from datetime import datetime

REQUEST_DDL = ("request_id bigint, ts timestamp_ntz, method string, path string, "
               "client_ip string, node string, received_at timestamp_ntz")


def t(text: str) -> datetime:
    return datetime.fromisoformat(text)


def requests_df(spark, rows):
    """Request rows (request_id, ts, method, path, client_ip[, node[, received_at]])."""
    full = []
    for row in rows:
        row = tuple(row)
        if len(row) == 5:
            row = row + ("api-1",)
        if len(row) == 6:
            row = row + (row[1] or t("2024-01-01 00:00:00"),)
        full.append(row)
    return spark.createDataFrame(full, REQUEST_DDL)


def sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)
