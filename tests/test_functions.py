"""Tests for column expressions. All secrets and malformed strings are synthetic test data."""

import csv
import hmac
import io
import json
import random
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.support import collect_rows, session_settings
from wardline.functions import times
from wardline.functions.json_text import parse_json_object
from wardline.functions.months import is_month, is_month_name
from wardline.functions.tokens import SECRET_ENV_VAR, Pseudonymizer
from wardline.runtime import create_local_df


def apply_to_texts(spark, column_fn, texts):
    df = create_local_df(spark, enumerate(texts), "position int, text string")
    return [
        value
        for _, value in collect_rows(df.select("position", column_fn(F.col("text"))))
    ]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_timestamp_parsing_is_independent_of_session_time_zone(spark, zone):
    cases = {
        "2021-03-14": datetime(2021, 3, 14),
        "2021-03-14 02:30:00": datetime(2021, 3, 14, 2, 30),
        "2021-03-14T02:30:00.000001Z": datetime(2021, 3, 14, 2, 30, 0, 1),
        "2021-03-14T02:30:00.25+05:30": datetime(2021, 3, 13, 21, 0, 0, 250000),
        "2020-02-29 23:00:00-05:00": datetime(2020, 3, 1, 4),
        "1582-10-10": datetime(1582, 10, 10),
    }
    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        assert apply_to_texts(spark, times.parse_time, cases) == list(cases.values())


def test_invalid_timestamps_parse_to_null(spark):
    texts = [
        None,
        "",
        "now",
        "2021",
        "2021-3-4",
        " 2021-03-14",
        "2021-03-14\n",
        "2021-03-14Z",
    ]
    texts += ["2021-02-29", "0000-01-01", "2021-03-14T09:30", "2021-03-14T24:00:00"]
    texts += [
        "2021-03-14T09:30:00.1234567",
        "2021-03-14T09:30:00+0530",
        "03/14/2021 09:30",
    ]
    assert apply_to_texts(spark, times.parse_time, texts) == [None] * len(texts)


def test_age_floors_elapsed_days(spark):
    birthdates = [
        "2000-01-01",
        "2025-12-13",
        "2025-12-13T00:00:01Z",
        "2026-01-19T00:00:01Z",
        None,
    ]
    ages = apply_to_texts(
        spark,
        lambda t: times.age_years(times.parse_time(t), date(2026, 1, 1)),
        birthdates,
    )
    assert ages == [26.0, 0.1, 0.0, -0.1, None]


def test_months_are_six_ascii_digits(spark):
    names = [
        "202501",
        "202513",
        "000000",
        "20251",
        "2025011",
        "202501\n",
        "２０２５０１",
        "v1",
        "",
    ]
    expected = [True] * 3 + [False] * 6
    assert (
        apply_to_texts(spark, is_month, names)
        == list(map(is_month_name, names))
        == expected
    )


@pytest.mark.parametrize("secret_text", ["short", "k" * 64, "k" * 65, "schlüssel"])
def test_tokens_are_hmac_sha256(spark, secret_text):
    ids = ["123", "", " 123", "é", "é", "x" * 1000]
    expected = [
        hmac.digest(secret_text.encode(), i.encode(), "sha256").hex() for i in ids
    ]
    assert apply_to_texts(
        spark, Pseudonymizer(spark, secret_text).token, [*ids, None]
    ) == [*expected, None]


def test_pseudonymizer_requires_secret(spark, monkeypatch):
    with pytest.raises(ValueError, match="secret"):
        Pseudonymizer(spark, "")
    monkeypatch.delenv(SECRET_ENV_VAR)
    with pytest.raises(ValueError, match=SECRET_ENV_VAR):
        Pseudonymizer(spark)


def test_query_plans_do_not_leak_secret(spark, capsys):
    secret = b"a-made-up-secret"
    pseudonymizer = Pseudonymizer(spark, secret.decode())
    offsets_df = spark.range(3).select(
        pseudonymizer.offset_days(pseudonymizer.token("id"))
    )
    offsets_df.collect()
    for mode in ("extended", "formatted", "codegen"):
        offsets_df.explain(mode)
    plan_text = capsys.readouterr().out.lower()
    assert "sha2" in plan_text
    for pad in (0, 0x36, 0x5C):
        padded = bytes(byte ^ pad for byte in secret)
        assert (
            padded.hex() not in plan_text and padded.decode().lower() not in plan_text
        )


def test_date_offsets_are_uniform_and_depend_on_secret(spark):
    pseudonymizer = Pseudonymizer(spark, "one")
    other = Pseudonymizer(spark, "other")
    tokens_df = spark.range(36_500).select(pseudonymizer.token("id").alias("token"))
    counts = dict(
        tokens_df.select(pseudonymizer.offset_days("token").alias("d"))
        .groupBy("d")
        .count()
        .collect()
    )
    assert set(counts) == set(range(365))
    assert 55 < min(counts.values()) and max(counts.values()) < 150
    assert (
        tokens_df.filter(
            pseudonymizer.offset_days("token") == other.offset_days("token")
        ).count()
        < 200
    )
    assert (
        pseudonymizer.fingerprint
        != other.fingerprint
        != Pseudonymizer(spark, "other", 30).fingerprint
    )


def test_accepts_only_single_strict_json_object(spark):
    rng = random.Random(6)
    valid_json = '{"a": "x", "b": [1, {"a": null}], "c": -1.5e3}'
    texts = [
        '{"a": "x"},{"end_mark": "0"}]}',
        '{"a": "w", "a": "x"}',
        "[]",
        "null",
        '"x"',
        "",
    ]
    for _ in range(3000):
        pos = rng.randrange(len(valid_json) + 1)
        texts.append(
            valid_json[:pos]
            + rng.choice('{}[],:"\\ \t0e')
            + valid_json[pos + rng.randrange(2) :]
        )

    def is_json_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    accepted = apply_to_texts(
        spark, lambda text: parse_json_object(text, "a string").isNotNull(), texts
    )
    assert dict(zip(texts, accepted)) == {text: is_json_object(text) for text in texts}
