"""Reports over staged flight lines and the raw deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlake.functions.measures import cents, mean_from_cents, pct
from flightlake.schemas import RAW_FLIGHT_COLUMNS

_NULL_MARK = "\u0000"


def _nulls_last_order(cols: list[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in cols]


def staging_volume(typed: DataFrame) -> DataFrame:
    return typed.agg(
        F.count_distinct("source_file").alias("source_files_cnt"),
        F.count(F.lit(1)).alias("rows_cnt"),
        F.min("flight_dt").alias("min_flight_dt"),
        F.max("flight_dt").alias("max_flight_dt"),
    )


def rows_per_file(typed: DataFrame, prefix: str) -> DataFrame:
    """Staged rows per file under a literal prefix."""
    f = F.col("source_file")
    return (
        typed.filter(f.startswith(prefix) & f.endswith(".csv.gz"))
        .groupBy("source_file")
        .agg(F.count(F.lit(1)).alias("staged_rows"))
    )


def arrival_lag_profile(typed_with_file: DataFrame) -> DataFrame:
    """Lines by days between flight date and the file's arrival date."""
    lag = F.datediff(F.to_date("modified_at"), F.col("flight_dt")).cast("int")
    return (
        typed_with_file.withColumn("lag_days", lag)
        .groupBy("lag_days")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("source_file").alias("files"),
            F.count_if(~F.col("flight_dt").eqNullSafe(F.col("folder_date"))).alias("late_lines"),
        )
    )


def status_split_counts(typed_with_file: DataFrame) -> DataFrame:
    c = F.col("cancelled")
    return typed_with_file.groupBy("folder_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(c == F.lit(False)).alias("performed"),
        F.count_if(c == F.lit(True)).alias("cancelled"),
        F.count_if(c.isNull()).alias("neither"),
    )


def daily_network_summary(typed: DataFrame) -> DataFrame:
    performed = F.col("cancelled") == F.lit(False)
    o, d = F.col("origin_code"), F.col("dest_code")
    return typed.groupBy("flight_dt").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(performed).alias("performed"),
        F.count_if(F.col("cancelled") == F.lit(True)).alias("cancelled"),
        F.count_distinct(F.when(performed, F.col("carrier_code"))).alias("carriers"),
        F.count_distinct(F.when(performed, o)).alias("origins"),
        F.count_distinct(F.when(performed, o), F.when(performed, d)).alias("routes"),
        F.coalesce(F.sum(F.when(performed, F.col("distance"))), F.lit(0)).cast("decimal(22,2)").alias("miles"),
    )


def route_delay_ranking(typed: DataFrame, min_flights: int = 50, k: int = 20) -> DataFrame:
    """The k routes with the worst exact mean departure delay among busy routes."""
    flown = typed.filter(
        (F.col("cancelled") == F.lit(False)) & F.col("origin_code").isNotNull() & F.col("dest_code").isNotNull()
    )
    g = flown.groupBy("origin_code", "dest_code").agg(
        F.count(F.lit(1)).alias("flights"),
        F.sum(cents("dep_delay_min")).alias("_cents"),
        F.count("dep_delay_min").alias("_n"),
    )
    g = g.filter((F.col("flights") >= F.lit(min_flights)) & (F.col("_n") > 0))
    exact = F.col("_cents").cast("decimal(20,0)") / F.col("_n").cast("decimal(20,0)")
    top = g.withColumn("_exact", exact).orderBy(
        F.desc("_exact"), F.asc("origin_code"), F.asc("dest_code")
    ).limit(k)
    # At most k rows remain: numbering them in one window is bounded.
    w = Window.orderBy(F.desc("_exact"), F.asc("origin_code"), F.asc("dest_code"))
    return top.select(
        F.row_number().over(w).cast("int").alias("rnk"),
        "origin_code",
        "dest_code",
        "flights",
        mean_from_cents(F.col("_cents"), F.col("_n")).alias("avg_delay_mins"),
    )


def carrier_monthly_on_time(typed: DataFrame) -> DataFrame:
    c = F.col("cancelled")
    d = F.col("dep_delay_min")
    flown = c == F.lit(False)
    g = typed.groupBy("carrier_code", "year", "month").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(c == F.lit(True)).alias("cancelled"),
        F.count_if(c.isNull()).alias("unknown_status"),
        F.count_if(flown & (d > F.lit(0))).alias("delayed"),
        F.count_if(flown & (d <= F.lit(0))).alias("on_time"),
        F.count_if(flown & d.isNull()).alias("no_delay_value"),
    )
    return g.withColumn("on_time_pct", pct(F.col("on_time"), F.col("on_time") + F.col("delayed")))


def top_routes(typed: DataFrame, airports: DataFrame, k: int = 10) -> DataFrame:
    """The k busiest origin-destination pairs with airport names, all statuses."""
    names = airports.filter(F.col("iata_code").isNotNull()).select("iata_code", "name")
    o = names.select(F.col("iata_code").alias("origin_code"), F.col("name").alias("origin_airport_name"))
    d = names.select(F.col("iata_code").alias("dest_code"), F.col("name").alias("dest_airport_name"))
    g = (
        typed.groupBy("origin_code", "dest_code")
        .agg(F.count(F.lit(1)).alias("_n"))
        .join(o, "origin_code", "left")
        .join(d, "dest_code", "left")
        .groupBy("origin_code", "origin_airport_name", "dest_code", "dest_airport_name")
        .agg(F.sum("_n").alias("flights_cnt"))
    )
    order = [F.desc("flights_cnt")] + _nulls_last_order(
        ["origin_code", "dest_code", "origin_airport_name", "dest_airport_name"]
    )
    top = g.orderBy(*order).limit(k)
    # k rows remain: the numbering window is bounded.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rnk"),
        "origin_code",
        "origin_airport_name",
        "dest_code",
        "dest_airport_name",
        "flights_cnt",
    )


def zone_coverage(typed: DataFrame, zones: DataFrame, airports: DataFrame) -> DataFrame:
    """Origin codes with no usable zone row, with the staged flights they affect."""
    zoned = zones.filter(F.col("iata_code").isNotNull() & F.col("timezone").isNotNull()).select(
        F.col("iata_code").alias("origin_code")
    ).distinct()
    known = airports.filter(F.col("iata_code").isNotNull()).select(F.col("iata_code").alias("origin_code")).distinct()
    counts = typed.filter(F.col("origin_code").isNotNull()).groupBy("origin_code").agg(
        F.count(F.lit(1)).alias("flights")
    )
    uncovered = counts.join(zoned, "origin_code", "left_anti")
    return uncovered.join(known.withColumn("in_directory", F.lit(True)), "origin_code", "left").select(
        "origin_code", "flights", F.coalesce(F.col("in_directory"), F.lit(False)).alias("in_directory")
    )


def missing_airport_codes(typed: DataFrame, airports: DataFrame, prefix: str) -> DataFrame:
    """Distinct origin and destination codes the directory does not know."""
    scoped = typed.filter(F.col("source_file").startswith(prefix))
    known = airports.filter(F.col("iata_code").isNotNull()).select(F.col("iata_code").alias("code")).distinct()
    sides = []
    for side, col in (("origin", "origin_code"), ("dest", "dest_code")):
        codes = scoped.filter(F.col(col).isNotNull()).select(F.col(col).alias("code")).distinct()
        missing = codes.join(known, "code", "left_anti").withColumn("side", F.lit(side))
        sides.append(missing)
    missing = sides[0].unionByName(sides[1])
    # Unknown codes are a short list (bounded by the code space, not by flights).
    lists = missing.groupBy("side").agg(F.array_sort(F.collect_list("code")).alias("codes"))
    base = typed.sparkSession.createDataFrame([("origin",), ("dest",)], "side string")
    return base.join(lists, "side", "left").select(
        "side",
        F.coalesce(F.size("codes"), F.lit(0)).cast("long").alias("missing_codes"),
        F.coalesce(F.col("codes"), F.array().cast("array<string>")).alias("codes"),
        F.lit("warning").alias("severity"),
    )


def approx_distinct_tails(typed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct aircraft per carrier and month."""
    return (
        typed.filter(F.col("cancelled") == F.lit(False))
        .groupBy("carrier_code", "year", "month")
        .agg(
            F.approx_count_distinct("tail_num", rsd).cast("long").alias("tails_est"),
            F.count(F.lit(1)).alias("flights"),
        )
    )


def line_fingerprint(cols: list[str] = RAW_FLIGHT_COLUMNS, with_position: bool = False) -> Column:
    """64-bit hash of a line's flight columns with NULL distinct from any text."""
    parts = [F.coalesce(F.col(c), F.lit(_NULL_MARK)) for c in cols]
    flags = F.concat_ws("", *[F.when(F.col(c).isNull(), F.lit("1")).otherwise(F.lit("0")) for c in cols])
    if with_position:
        parts = [F.col("record_no").cast("string")] + parts
    return F.xxhash64(flags, *parts)


def duplicate_flight_lines(records: DataFrame) -> DataFrame:
    """Lines repeated within one file (all 24 flight columns equal, NULL equal NULL).

    Only (file, hash) pairs are shuffled to find candidates; the few candidate
    lines are then grouped on their full text, so a hash collision can never
    produce a wrong answer.
    """
    hashed = records.select("source_file", "record_no", *RAW_FLIGHT_COLUMNS).withColumn(
        "_h", line_fingerprint()
    )
    candidates = (
        hashed.groupBy("source_file", "_h")
        .agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") > 1)
        .select("source_file", "_h")
    )
    lines = hashed.join(candidates, ["source_file", "_h"], "left_semi")
    return (
        lines.groupBy("source_file", *RAW_FLIGHT_COLUMNS)
        .agg(F.min("record_no").cast("int").alias("first_record_no"), F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
        .select("source_file", "first_record_no", "copies")
    )


def redelivered_files(records: DataFrame) -> DataFrame:
    """Files delivered again under another path with identical content.

    Each file gets an order-sensitive content fingerprint (XOR of per-line
    hashes that include the line number, plus the line count); files sharing a
    fingerprint are then compared line by line with the group's smallest path,
    so the answer is exact and no pairs within a group are formed.
    """
    lines = records.select("source_file", "record_no", *RAW_FLIGHT_COLUMNS)
    prints = lines.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.bit_xor(line_fingerprint(with_position=True)).alias("_f1"),
        F.bit_xor(F.hash(F.lit(7), line_fingerprint(with_position=True))).alias("_f2"),
    )
    fw = Window.partitionBy("lines", "_f1", "_f2")
    grouped = prints.select(
        "source_file",
        "lines",
        F.min("source_file").over(fw).alias("copy_group"),
        F.count(F.lit(1)).over(fw).alias("_size"),
    ).filter(F.col("_size") > 1)
    members = grouped.filter(F.col("source_file") != F.col("copy_group")).select("source_file", "copy_group")
    member_lines = lines.join(members, "source_file", "inner")
    rep_lines = lines.join(
        members.select(F.col("copy_group").alias("source_file")).distinct(), "source_file", "left_semi"
    )
    rep = rep_lines.select(
        F.col("source_file").alias("copy_group"),
        "record_no",
        *[F.col(c).alias(f"_r_{c}") for c in RAW_FLIGHT_COLUMNS],
    )
    compared = member_lines.join(rep, ["copy_group", "record_no"], "inner")
    same = None
    for c in RAW_FLIGHT_COLUMNS:
        eq = F.col(c).eqNullSafe(F.col(f"_r_{c}"))
        same = eq if same is None else same & eq
    # record_no is unique within a file and the line counts are equal, so a
    # member equals its representative when every one of its lines matched.
    verified = (
        compared.groupBy("source_file", "copy_group")
        .agg(F.count_if(same).alias("_eq"))
        .join(prints.select("source_file", F.col("lines").alias("_lines")), "source_file", "inner")
        .filter(F.col("_eq") == F.col("_lines"))
        .select("source_file", "copy_group")
    )
    confirmed = verified.unionByName(verified.select(F.col("copy_group").alias("source_file"), "copy_group")).distinct()
    sizes = confirmed.groupBy("copy_group").agg(F.count(F.lit(1)).alias("group_size"))
    return (
        confirmed.join(sizes, "copy_group", "inner")
        .join(prints.select("source_file", "lines"), "source_file", "inner")
        .select("source_file", "copy_group", "group_size", "lines")
    )
