"""Pseudonymise clinical tables by tokenising ids, dropping identifier columns and shifting dates.

Columns that are not listed as identifiers pass through unchanged, including free text. The
result is pseudonymised, not anonymous.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions.columns import quoted, union_by_name
from wardline.functions.times import add_days, timestamp_column
from wardline.functions.tokens import Pseudonymizer
from wardline.operators.dedup import deduplicate_patients
from wardline.operators.skew import LookupTable
from wardline.operators.snapshots import Tables
from wardline.runtime import cached, materialize
from wardline.schemas import IDENTIFIER_COLUMNS
from wardline.session import get_broadcast_threshold

DateColumns = Mapping[str, Sequence[str]]

# Date columns used to build features. See ``schemas.TIME_COLUMNS`` for all date columns.
FEATURE_DATES: DateColumns = {
    "patients": ("birthdate",),
    "encounters": ("start_time", "stop_time"),
}

# Number of hash buckets for ids. At most half of the bucket numbers are ever broadcast.
ID_BUCKETS = 1 << 20

_TOKEN_AND_OFFSET_BYTES = 100


def build_token_map(
    patients: DataFrame, key: Pseudonymizer, scope: Sequence[str] = ()
) -> DataFrame:
    """Map each distinct non-null ``id`` to its ``patient_token``. Never store this table."""
    ids = patients.filter(F.col("id").isNotNull()).select(*scope, "id").distinct()
    return ids.withColumn("patient_token", key.token("id"))


def mask_patients(patients: DataFrame, key: Pseudonymizer) -> DataFrame:
    """Add ``patient_token`` and drop any identifier columns."""
    return patients.withColumn("patient_token", key.token("id")).drop(
        *IDENTIFIER_COLUMNS
    )


def shift_dates(df: DataFrame, columns: Sequence[str], key: Pseudonymizer) -> DataFrame:
    """Shift ``columns`` forward by each row's ``patient_token`` offset, skipping missing columns.

    Shifted columns become timestamps, and are null if the value is unparseable or the token null.
    """
    return _apply_offset(_with_offset(df, key), columns)


class PatientLinker:
    """Replaces the raw ``patient`` id in child tables with a token and shifts their dates.

    Tokens and offsets are computed once per patient and joined in. If the join would shuffle rows
    only to add a token, rows whose patient is known to exist hash their id directly instead.
    ``scope`` lists additional join keys, such as a site, within which an id must match.
    """

    def __init__(
        self, patients: DataFrame, key: Pseudonymizer, scope: Sequence[str] = ()
    ):
        self._key = key
        self._ids = patients.select(*scope, F.col("id").alias("patient")).dropna()
        self._tokens = _build_token_lookup(
            _with_offset(build_token_map(patients, key, scope), key), scope
        )

    def mask(self, df: DataFrame, date_columns: Sequence[str] = ()) -> DataFrame:
        """Mask ``df``, keeping all rows. Unmatched patients get a null token and null dates.

        ``df`` may be evaluated several times, so it must be deterministic.
        """
        buckets = None if date_columns else self._doubtful_buckets(df)
        if buckets is None:
            return _mask_child_table(df, self._tokens, date_columns)
        join_condition = _bucket(self._ids.columns) == buckets["_bucket"]
        joined_df = _mask_child_table(
            df.join(F.broadcast(buckets), join_condition, "left_semi"), self._tokens, ()
        )
        matched_df = df.join(F.broadcast(buckets), join_condition, "left_anti")
        hashed_df = matched_df.withColumn("patient_token", self._key.token("patient"))
        return union_by_name(
            [joined_df, hashed_df.select(*map(quoted, joined_df.columns))]
        )

    def _doubtful_buckets(self, df: DataFrame) -> DataFrame | None:
        """Return the hash buckets containing unmatched patients, or None to join all rows.

        All patients in other buckets have a match. Collisions only send more rows through the join.
        """
        if self._tokens.is_broadcast or get_broadcast_threshold(df.sparkSession) <= 0:
            return None
        join_keys = self._ids.columns
        child_ids = df.select(*join_keys).dropna(subset="patient")
        # Ids of other types can compare equal but differ in representation, and so in their hash.
        if (
            child_ids.dtypes != self._ids.dtypes
            or ("patient", "string") not in child_ids.dtypes
        ):
            return None
        all_ids = union_by_name(
            [child_ids, self._ids.withColumn("_known", F.lit(True))]
        )
        unmatched_ids = (
            all_ids.groupBy(*join_keys)
            .agg(F.count("_known").alias("_records"))
            .filter("_records = 0")
        )
        buckets = materialize(
            unmatched_ids.select(_bucket(join_keys).alias("_bucket")).distinct()
        )
        return buckets if buckets.count() <= ID_BUCKETS // 2 else None


def mask_tables(
    tables: Tables,
    key: Pseudonymizer,
    date_columns: DateColumns = FEATURE_DATES,
    scope: Sequence[str] = (),
) -> dict[str, DataFrame]:
    """Mask all tables, keeping the first ``patients`` record per id and every child table row."""
    return _apply_masking(
        _build_masked_patients(tables["patients"], key, scope),
        tables,
        date_columns,
        scope,
        {},
    )


@contextmanager
def masking(
    tables: Tables,
    key: Pseudonymizer,
    date_columns: DateColumns = FEATURE_DATES,
    scope: Sequence[str] = (),
    like: Tables | None = None,
) -> Iterator[dict[str, DataFrame]]:
    """Like ``mask_tables``, but cache patients within the block so they are read and hashed once.

    ``like`` may provide equivalent tables that are cheaper to scan for skewed patient keys.
    """
    with cached(_build_masked_patients(tables["patients"], key, scope)) as patients:
        yield _apply_masking(patients, tables, date_columns, scope, like or {})


def mask_histories(histories: DataFrame, key: Pseudonymizer) -> DataFrame:
    """Mask patient histories that were aggregated from raw tables.

    All of a patient's dates shift by the same offset, so this is equivalent to aggregating masked
    tables but avoids joining a token onto every encounter and condition.
    """
    tokenised_df = histories.withColumn("patient_token", key.token("patient")).drop(
        "patient"
    )
    return shift_dates(
        tokenised_df, ["birthdate", "first_encounter", "last_encounter"], key
    )


def _build_masked_patients(
    patients: DataFrame, key: Pseudonymizer, scope: Sequence[str]
) -> DataFrame:
    """Keep each patient's first record, add token and offset, and drop identifiers but ``id``."""
    redacted_df = patients.drop(*(name for name in IDENTIFIER_COLUMNS if name != "id"))
    deduped_df = deduplicate_patients(
        patients, redacted_df.drop(*scope, "id").columns, [*scope, "id"]
    )
    reordered_df = deduped_df.select(*map(quoted, redacted_df.columns))
    return _with_offset(reordered_df.withColumn("patient_token", key.token("id")), key)


def _apply_masking(
    patients: DataFrame,
    tables: Tables,
    date_columns: DateColumns,
    scope: Sequence[str],
    like: Tables,
) -> dict[str, DataFrame]:
    tokens = _build_token_lookup(patients, scope)
    masked = {
        "patients": _apply_offset(patients.drop("id"), date_columns.get("patients", ()))
    }
    for name, df in tables.items():
        if name != "patients":
            masked[name] = _mask_child_table(
                df, tokens, date_columns.get(name, ()), like.get(name)
            )
    return masked


def _build_token_lookup(patients: DataFrame, scope: Sequence[str]) -> LookupTable:
    tokens = patients.select(
        *scope, F.col("id").alias("patient"), "patient_token", "_offset"
    )
    return LookupTable(
        tokens, [*scope, "patient"], _TOKEN_AND_OFFSET_BYTES, unique=True
    )


def _mask_child_table(
    df: DataFrame,
    tokens: LookupTable,
    date_columns: Sequence[str],
    like: DataFrame | None = None,
) -> DataFrame:
    output_cols = [quoted(name) for name in df.columns if name != "patient"]
    return _apply_offset(tokens.join(df, like=like), date_columns).select(
        *output_cols, "patient_token"
    )


def _bucket(keys: Sequence[str]) -> Column:
    """Return the hash bucket, or null for a null patient, whose token is null even if joined."""
    return F.when(
        F.col("patient").isNotNull(), F.pmod(F.xxhash64(*keys), F.lit(ID_BUCKETS))
    )


def _with_offset(df: DataFrame, key: Pseudonymizer) -> DataFrame:
    return df.withColumn("_offset", key.offset_days("patient_token"))


def _apply_offset(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    existing_cols = [name for name in columns if name in df.columns]
    shifted_cols = {
        name: add_days(timestamp_column(df, name), F.col("_offset"))
        for name in existing_cols
    }
    return df.withColumns(shifted_cols).drop("_offset")
