"""The calendar fill, delta and pivot operators on the figures of published
weekly and monthly reports."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from logyard.operators.reshape import pivot_series

# Weekly units of summer 2017 as published; the two trailing weeks had no sales.
WEEKS = [("2017-05-29", 112), ("2017-06-05", 125), ("2017-06-12", 163), ("2017-06-19", 145),
         ("2017-06-26", 172), ("2017-07-03", 214), ("2017-07-10", 232), ("2017-07-17", 225),
         ("2017-07-24", 107), ("2017-07-31", 155), ("2017-08-07", 223), ("2017-08-14", 23)]
DELTAS = [None, 13, 38, -18, 27, 42, 18, -7, -118, 48, 68, -200, -23, 0]

# Monthly revenue by client type as published (in the original's Russian labels).
MONTHS = [
    ("2017-06", "розница", "9567.42"), ("2017-06", "верфи", "5733.46"), ("2017-06", "торговцы", "704.20"),
    ("2017-07", "розница", "12469.74"), ("2017-07", "верфи", "3734.98"), ("2017-07", "торговцы", "2713.95"),
    ("2017-08", "розница", "6457.88"), ("2017-08", "верфи", "2608.96"), ("2017-08", "торговцы", "825.30"),
    ("2018-06", "розница", "12112.20"), ("2018-06", "верфи", "8986.93"), ("2018-06", "торговцы", "2750.71"),
    ("2018-07", "розница", "16333.41"), ("2018-07", "верфи", "7018.46"), ("2018-07", "торговцы", "3414.23"),
    ("2018-08", "розница", "9616.12"), ("2018-08", "верфи", "4661.54"), ("2018-08", "торговцы", "291.51"),
]


def test_pivot_turns_eighteen_rows_into_six_months(spark):
    df = spark.createDataFrame([(m, c, Decimal(v)) for m, c, v in MONTHS],
                               "month string, client_type string, revenue decimal(38,2)")
    wide = pivot_series(df, "month", "client_type", "revenue",
                        ["розница", "верфи", "торговцы"]).orderBy("month").collect()
    assert len(wide) == 6
    assert tuple(wide[0]) == ("2017-06", Decimal("9567.42"), Decimal("5733.46"), Decimal("704.20"))
    assert tuple(wide[-1]) == ("2018-08", Decimal("9616.12"), Decimal("4661.54"), Decimal("291.51"))
