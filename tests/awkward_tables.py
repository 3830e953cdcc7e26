"""Small tables with edge cases, nulls, duplicates and skew (one patient has a third of the rows).

All people, identifiers, notes and malformed strings are synthetic test data.
"""

import csv
import io
import json
import math
import random

import pyarrow as pa
import pyarrow.parquet as pq

_ARROW_TYPES = {"bigint": pa.int64(), "int": pa.int32(), "double": pa.float64()}
_MONTH_FOLDERS = [
    "000001",
    "202501",
    "202506",
    "202509",
    "202509",
    "202510",
    "202512",
    "202513",
]
_INVALID_MONTHS = ["v1", "20251", "202501\n", "２０２５０１", ""]
_IDS = ["", " p1", "P1", "é", "e\u0301", "NA", 'a"b,c', *(f"p{n}" for n in range(45))]
_INVALID_TIMESTAMPS = [
    None,
    "",
    "unknown",
    "2021-02-30",
    "2021-03-14 09:30",
    "2021-03-14\n",
    "0000-01-01",
]
_CATEGORIES = [
    "a",
    "a",
    "a",
    "b",
    "b",
    "B",
    "b ",
    "",
    "é",
    "\U0001f600",
    "～",
    "it's",
    None,
]
_OBSERVATION_VALUES = [
    "7",
    "-0.5",
    "12.25",
    "12,5",
    "<0.1",
    "1e3",
    "5.",
    " 7",
    "",
    "NA",
    None,
]
_NOTES = [
    'say "hi", then\nleave',
    "line\r\nbreak",
    "back\\slash\\",
    " padded ",
    '"',
    "#note",
]
