"""Audits of the re-identification risk that remains after masking."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions.columns import union_by_name
from wardline.functions.times import period_number, timestamp_column
from wardline.functions.tokens import Pseudonymizer
from wardline.operators.skew import LookupTable
from wardline.operators.snapshots import Tables, union_tables
from wardline.runtime import cached, materialize
from wardline.schemas import TIME_COLUMNS

AUDITED_IDENTIFIERS = ("id", "ssn", "phone", "last_name")

# Use a direct substring search for patients with at most this many identifier values.
_MAX_DIRECT_SEARCH_VALUES = 64
# Matches the bitmap size of Spark's bitmap_construct_agg.
_BLOOM_FILTER_BITS = 1 << 15
_PREFIX_BYTES = 3


def find_identifier_leaks(
    patients_df: DataFrame,
    observations_df: DataFrame,
    pseudonymizer: Pseudonymizer,
    identifier_cols: Sequence[str] = AUDITED_IDENTIFIERS,
) -> DataFrame:
    """Count observations containing their patient's identifiers, per token and identifier kind."""
    identifiers_df = (
        patients_df.filter(F.col("id").isNotNull())
        .withColumn("patient", F.col("id"))
        .unpivot("patient", list(identifier_cols), "identifier_kind", "value")
        .filter(F.col("value") != "")
        .withColumn("value", F.col("value").cast("binary"))
        .distinct()
    )
    # Cast to binary because slicing a string by character position scans it from the start.
    texts_df = observations_df.selectExpr(
        "patient", "binary(obs_value) AS text", "drop_month"
    ).dropna()
    # Both DataFrames are reused, but only the audit results may be written to storage.
    with cached(identifiers_df), cached(
        find_candidate_substrings(texts_df, identifiers_df)
    ) as candidates_df:
        matches_df = LookupTable(identifiers_df, ["patient", "value"]).join(
            candidates_df, "inner"
        )
        return materialize(
            matches_df.drop("value")
            .distinct()
            .groupBy("patient", "identifier_kind")
            .agg(
                F.sum("copies").alias("leaking_rows"),
                F.min("drop_month").alias("first_month"),
            )
            .select(pseudonymizer.token("patient").alias("patient_token"), "*")
            .drop("patient")
        )


def profile_k_anonymity(
    patients_df: DataFrame, quasi_identifiers: Sequence[Column | str]
) -> DataFrame:
    """Compute the distribution of equivalence class sizes for ``quasi_identifiers``.

    The window runs over distinct group sizes, and n patients produce fewer than sqrt(2n) of them.
    """
    cumulative_window = Window.orderBy("group_size")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    patient_count = F.sum("patient_count")
    return (
        patients_df.groupBy(*quasi_identifiers)
        .agg(F.count("*").alias("group_size"))
        .groupBy("group_size")
        .agg(
            F.count("*").alias("group_count"),
            F.sum("group_size").alias("patient_count"),
        )
        .withColumn(
            "share_at_most",
            patient_count.over(cumulative_window) / patient_count.over(total_window),
        )
    )


def audit_offset_exposure(
    masked_tables: Tables, pseudonymizer: Pseudonymizer
) -> DataFrame:
    """Count the patients whose date shift offset can be inferred from masked data, per table.

    A condition or observation usually starts on the first day of its encounter. If only encounters
    are shifted, the most frequent difference between the two dates reveals the offset.
    ``pseudonymizer`` is used only to verify the inferred offset.
    """

    def get_start_days(
        table_name: str, encounter_col: str, output_col: str
    ) -> DataFrame:
        df = masked_tables[table_name].withColumnRenamed(encounter_col, "encounter")
        start_day = period_number(
            F.min(timestamp_column(df, TIME_COLUMNS[table_name][0]))
        )
        return (
            df.groupBy("patient_token", "encounter")
            .agg(start_day.alias(output_col))
            .dropna()
        )

    start_days = {
        name: get_start_days(name, "encounter", "day")
        for name in ("conditions", "observations")
    }
    matches_offset = F.col("guess") == pseudonymizer.offset_days("patient_token")
    cohort_size = masked_tables["patients"].agg(F.count("*")).scalar()
    return (
        union_tables(start_days)
        .join(
            get_start_days("encounters", "id", "shifted_day"),
            ["patient_token", "encounter"],
        )
        .groupBy("table_name", "patient_token", F.expr("shifted_day - day AS distance"))
        .count()
        .groupBy("table_name", "patient_token")
        .agg(F.max_by("distance", F.struct("count", "distance")).alias("guess"))
        .withColumn("is_right", matches_offset)
        .groupBy("table_name")
        .agg(
            F.count("*").alias("patients_with_clue"),
            F.count_if("is_right").alias("exposed"),
        )
        .withColumn("exposed_share", F.col("exposed") / cohort_size)
    )


def find_candidate_substrings(
    texts_df: DataFrame, identifiers_df: DataFrame
) -> DataFrame:
    """Find each text's distinct substrings that may be its patient's identifiers, in one scan.

    Patients with few identifier values use a direct substring search. A shared patient record can
    accumulate any number of values, which would make that search quadratic. Those patients use
    Bloom filters instead: a substring is a candidate only if it has the length of an identifier
    and both its prefix and its full value pass the filters.
    """
    hot_patients_df = (
        identifiers_df.groupBy("patient")
        .count()
        .filter(F.col("count") > _MAX_DIRECT_SEARCH_VALUES)
    )
    hot_patient_lookup = LookupTable(hot_patients_df, ["patient"])
    value, text = F.col("value"), F.col("text")
    direct_groups = hot_patient_lookup.join(identifiers_df, "left_anti").groupBy(
        "patient"
    )
    bloom_groups = hot_patient_lookup.join(identifiers_df, "left_semi").groupBy(
        "patient"
    )
    min_length = F.min(F.length(value)).alias("shortest")
    search_index_df = union_by_name(
        [
            direct_groups.agg(min_length, F.collect_set("value").alias("own")),
            bloom_groups.agg(
                min_length,
                F.collect_set(F.length("value")).alias("widths"),
                _build_bloom_filter(_prefix(value)).alias("openings"),
                _build_bloom_filter(value).alias("wholes"),
            ),
        ]
    )

    def find_bloom_matches(length: Column) -> Column:
        def passes_filters(start: Column) -> Column:
            substring = F.substr(text, start, length)
            return _might_contain("wholes", substring) & _might_contain(
                "openings", _prefix(substring)
            )

        start_positions = F.filter(
            F.sequence(F.lit(1), F.length(text) - length + 1), passes_filters
        )
        return F.transform(start_positions, lambda start: F.substr(text, start, length))

    valid_lengths = F.filter("widths", lambda length: length <= F.length(text))
    candidates = F.coalesce(
        F.filter("own", lambda identifier: F.contains(text, identifier)),
        F.array_distinct(F.flatten(F.transform(valid_lengths, find_bloom_matches))),
    )
    searchable_df = (
        LookupTable(search_index_df, ["patient"])
        .join(texts_df, "inner")
        .filter("length(text) >= shortest")
    )
    candidates_df = searchable_df.withColumn("value", F.explode(candidates))
    return candidates_df.groupBy(
        "patient", F.sha2(text, 256).alias("text_id"), "value"
    ).agg(F.count("*").alias("copies"), F.min("drop_month").alias("drop_month"))


def _prefix(value: Column) -> Column:
    return F.substring(value, 1, _PREFIX_BYTES)


def _build_bloom_filter(values: Column) -> Column:
    """Aggregate ``values`` into a fixed-size, single-hash Bloom filter, as an array of bytes."""
    bitmap = F.bitmap_construct_agg(
        F.pmod(F.xxhash64(values), F.lit(_BLOOM_FILTER_BITS))
    )
    byte_positions = F.sequence(F.lit(1), F.lit(_BLOOM_FILTER_BITS // 8))
    hex_bytes = F.transform(
        byte_positions, lambda pos: F.hex(F.substring(bitmap, pos, 1))
    )
    return F.transform(hex_bytes, lambda byte: F.conv(byte, 16, 10).cast("short"))


def _might_contain(bloom_filter_col: str, value: Column) -> Column:
    bit_index = F.pmod(F.xxhash64(value), F.lit(_BLOOM_FILTER_BITS)).cast("int")
    return (
        F.getbit(F.get(bloom_filter_col, F.shiftright(bit_index, 3)), bit_index % 8)
        == 1
    )
