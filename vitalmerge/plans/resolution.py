"""Entity resolution: link each vendor record to at most one master hospital.

Rules, in priority order:

1. **Strict** – the record's provider id (CCN) equals a master ``cms_provider_id`` exactly; the
   lowest such ``hospital_id`` wins (a few CCNs are shared by annex campuses).
2. **Fuzzy** – only when the record has no CCN at all (an unknown or empty CCN is not retried):
   master hospitals in the same upper-cased city and state whose upper-cased name scores at
   least 90 on Jaro-Winkler (0-100, rounded down); highest score, then lowest ``hospital_id``.
3. Otherwise **unmatched**, with no hospital.

How it runs on Spark:

* Resolution depends only on a record's (CCN, city, state, name), so the strict rule is one
  row per CCN (an aggregate of the master) and the fuzzy rule is computed once per distinct
  (city, state, name) signature, then both are joined back with one left join whose right side is
  unique per key, so no record is ever duplicated or dropped.
* The key of that join is a text: the CCN, or the signature of a record without one. A third of the
  feed has no CCN, and joining it on a NULL key would hash all of it into one shuffle partition.
* Names to compare can be read from the deliveries themselves, so that picking each record's latest
  delivery, the costliest step over a large feed, runs once and not again for its names.
* The fuzzy rule compares distinct feed names with distinct master names of their (city, state)
  block. A name that the master holds letter by letter needs no comparison. The others are compared
  many at a time, over many small blocks or within a large one (see
  :mod:`~vitalmerge.functions.name_blocks`), and only each name's best hospital leaves the task. Large blocks are cut into a grid of cells sized by their pair count, so
  one very large city doesn't occupy a single task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import clock_time
from ..functions.name_blocks import CELL, cell_matcher
from ..operators.dedup import latest_per_key
from . import model
from .staging import staged_hospitals, staged_safety_grades
from ..sources import read_hospitals, read_safety_grades
from ..sources.workspace import shared_dir

BLOCK = ["city_upper", "state_upper"]


def _upper(col: str) -> Column:
    return F.upper(F.col(col))


def loaded_deliveries(staged_feed: DataFrame, as_of: datetime | None = None, begin: datetime | None = model.LOAD_BEGIN) -> DataFrame:
    """Deliveries loaded from ``begin`` (and by ``as_of``)."""
    rows = staged_feed.where(F.col("created_at").isNotNull())
    if begin is not None:
        rows = rows.where(F.col("created_at") >= clock_time(begin))
    if as_of is not None:
        rows = rows.where(F.col("created_at") <= clock_time(as_of))
    return rows


def current_feed(staged_feed: DataFrame, as_of: datetime | None = None, begin: datetime | None = model.LOAD_BEGIN) -> DataFrame:
    """The feed as the loads see it: the latest of the :func:`loaded_deliveries` per record key
    (facility, CCN, period; NULLs equal)."""
    return latest_per_key(loaded_deliveries(staged_feed, as_of, begin), model.FEED_KEY, "created_at")


def resolve_current(staged_feed: DataFrame, master: DataFrame, scored: DataFrame | None = None) -> DataFrame:
    """The current feed resolved against the staged master (see :func:`resolve`)."""
    return resolve(current_feed(staged_feed), master, scored=scored, deliveries=loaded_deliveries(staged_feed))


def strict_links(master: DataFrame) -> DataFrame:
    """One row per master CCN: the lowest hospital holding it."""
    return (
        master.where(F.col("cms_provider_id").isNotNull())
        .groupBy("cms_provider_id")
        .agg(F.min("hospital_id").alias("strict_hospital_id"))
    )


def name_signatures(df: DataFrame, name_col: str, city_col: str = "city", state_col: str = "state_code", keep_empty: bool = False) -> DataFrame:
    """Block keys and upper-cased name; rows that can never be scored (NULL block key or name)
    are left out, and so are empty names unless ``keep_empty`` (they score 0)."""
    usable = F.col("city_upper").isNotNull() & F.col("state_upper").isNotNull() & F.col("name_upper").isNotNull()
    if not keep_empty:
        usable = usable & (F.length("name_upper") > 0)
    return df.select(
        _upper(city_col).alias("city_upper"),
        _upper(state_col).alias("state_upper"),
        _upper(name_col).alias("name_upper"),
    ).where(usable)


PAIRS_PER_TASK = 8_000_000


def block_grid(left: DataFrame, right: DataFrame, pairs_per_task: int = PAIRS_PER_TASK) -> tuple[DataFrame, DataFrame]:
    """Both sides dealt to cells of their (city, state) block, so that each pair of a block meets in exactly one cell.

    One block can hold a large share of both sides, and its pairs grow with the product of the
    two. Each block is cut into a grid of ``a x b`` cells with ``a * b ~ left_rows * right_rows /
    pairs_per_task``: a left row lands in one grid row (by a hash of its name) and is copied
    into the ``b`` cells of that row, a right row lands in one grid column and is copied into
    its ``a`` cells. ``a`` and ``b`` follow the sides' sizes (``a / b ~ left_rows / right_rows``),
    which keeps the copies near ``sqrt`` of the pairs instead of copying a whole side per
    sub-block.
    """
    nl, nr = F.col("__nl"), F.col("__nr")
    cells = F.greatest(F.lit(1.0), F.ceil(nl * nr / F.lit(pairs_per_task)).cast("double"))
    grid_rows = F.least(nl, F.greatest(F.lit(1), F.round(F.sqrt(cells * nl / nr)).cast("long")))
    sizes = (
        left.groupBy(*BLOCK).agg(F.count(F.lit(1)).alias("__nl"))
        .join(right.groupBy(*BLOCK).agg(F.count(F.lit(1)).alias("__nr")), BLOCK)
        .withColumn("__a", grid_rows.cast("int"))
        .withColumn("__b", F.least(nr, F.greatest(F.lit(1), F.ceil(cells / F.col("__a")).cast("long"))).cast("int"))
        .select(*BLOCK, "__a", "__b")
    )
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    own = lambda name, count: F.pmod(F.xxhash64(name), F.col(count)).cast("int")
    l = left.join(sizes, BLOCK).withColumn("__i", own("left_name", "__a")).withColumn("__j", every("__b"))
    r = right.join(sizes, BLOCK).withColumn("__j", own("right_name", "__b")).withColumn("__i", every("__a"))
    return l.drop("__a", "__b"), r.drop("__a", "__b")


def salted_block_join(left: DataFrame, right: DataFrame, pairs_per_task: int = PAIRS_PER_TASK) -> DataFrame:
    """All (left, right) pairs sharing a (city, state) block, spread evenly over tasks (see :func:`block_grid`)."""
    l, r = block_grid(left, right, pairs_per_task)
    return l.join(r, CELL).drop("__i", "__j")


def compare_cells(left: DataFrame, right: DataFrame, threshold: int, best: bool = False) -> DataFrame:
    """Pairs of names in a block that reach ``threshold``: ``city_upper, state_upper, left_name, right_name, hospital_id, score``.

    ``left`` has ``left_name``, ``right`` has ``right_name`` and ``hospital_id``. With ``best`` each left name keeps
    its highest score alone, ties to the lowest id. Both sides run through a task as one stream sorted by cell, so a
    small city is no group of its own. The explicit partition count stays under adaptive execution, which
    would otherwise merge these byte-small inputs into one task.
    """
    parts = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    l, r = block_grid(left, right)
    rows = l.select(*CELL, F.lit(False).alias("right"), F.col("left_name").alias("name"), F.lit(None).cast("string").alias("hospital_id")).unionByName(
        r.select(*CELL, F.lit(True).alias("right"), F.col("right_name").alias("name"), "hospital_id"))
    return rows.repartition(parts, *CELL).sortWithinPartitions(*CELL, "right", "hospital_id", "name").mapInArrow(
        cell_matcher(threshold, best),
        "city_upper string, state_upper string, left_name string, right_name string, hospital_id string, score long")


def score_name_pairs(left: DataFrame, right: DataFrame, threshold: int) -> DataFrame:
    """Score distinct name pairs within each (city, state) block.

    ``left`` and ``right`` have ``city_upper, state_upper, name_upper``. Returns ``city_upper,
    state_upper, left_name, right_name, score`` for every pair in a shared block that reaches
    ``threshold``.
    """
    l, r = (side.select(*BLOCK, F.col("name_upper").alias(name)).distinct() for side, name in ((left, "left_name"), (right, "right_name")))
    return compare_cells(l, r.withColumn("hospital_id", F.lit(None).cast("string")), threshold).drop("hospital_id")


def best_hospitals(signatures: DataFrame, master: DataFrame, threshold: int, keep_empty: bool = False) -> DataFrame:
    """The best-scoring hospital of each (city, state, name) signature that has one reaching ``threshold``, ties to the lowest id.

    Columns: ``city_upper, state_upper, name_upper, fuzzy_hospital_id, fuzzy_score``. Only equal names score 100, so
    those are found by a plain join and the others are compared.
    """
    shared_dir(master.sparkSession)
    # Both lists of names are kept in the shared folder: counting the blocks, dealing them out and the plain join all
    # read them, and the feed and the master are read for them once.
    right = master_names(master, keep_empty).groupBy(*BLOCK, F.col("name_upper").alias("right_name")).agg(F.min("hospital_id").alias("hospital_id")).checkpoint()
    equal = right.where("right_name <> ''").withColumnsRenamed({"right_name": "left_name", "hospital_id": "equal_id"})
    left = signatures.select(*BLOCK, F.col("name_upper").alias("left_name")).distinct().join(equal, [*BLOCK, "left_name"], "left").checkpoint()
    near = compare_cells(left.where("equal_id is null").drop("equal_id"), right, threshold, best=True).drop("right_name")
    found = left.where("equal_id is not null").select(*BLOCK, "left_name", F.col("equal_id").alias("hospital_id"), F.lit(100).cast("long").alias("score"))
    return fuzzy_links(found.unionByName(near).withColumnRenamed("left_name", "name_upper"))


def master_names(master: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Distinct (block, upper name, hospital, name as entered) of the master."""
    usable = F.col("city_upper").isNotNull() & F.col("state_upper").isNotNull() & F.col("name_upper").isNotNull()
    if not keep_empty:
        usable = usable & (F.length("name_upper") > 0)
    return (
        master.select(
            _upper("city").alias("city_upper"),
            _upper("state_code").alias("state_upper"),
            _upper("hospital_name").alias("name_upper"),
            "hospital_id",
            "hospital_name",
        )
        .where(usable)
        .distinct()
    )


def fuzzy_candidates(feed_without_ccn: DataFrame, master: DataFrame, threshold: int = model.FUZZY_THRESHOLD,
                     scored: DataFrame | None = None) -> DataFrame:
    """Every (feed signature, hospital) pair scoring at least ``threshold``.

    ``scored`` holds name pairs scored before (see :mod:`~vitalmerge.plans.name_scores`); without it all are scored.

    Columns: ``city_upper, state_upper, name_upper`` (feed), ``hospital_id``, ``hospital_name``
    (the master's name as entered; the highest-scoring, then lowest, when a hospital's extracts
    differ), ``score``.
    """
    names = master_names(master)
    if scored is None:
        scored = score_name_pairs(name_signatures(feed_without_ccn, "facility_name"), names, threshold)
    joined = scored.join(
        names.withColumnRenamed("name_upper", "right_name"), BLOCK + ["right_name"], "inner"
    )
    return (
        joined.groupBy(*BLOCK, F.col("left_name").alias("name_upper"), "hospital_id")
        .agg(F.min(F.struct((-F.col("score")).alias("neg"), F.col("hospital_name").alias("name"))).alias("best"))
        .select(*BLOCK, "name_upper", "hospital_id", F.col("best.name").alias("hospital_name"), (-F.col("best.neg")).alias("score"))
    )


def fuzzy_links(candidates: DataFrame) -> DataFrame:
    """Best candidate per feed signature: highest score, then lowest ``hospital_id``."""
    return (
        candidates.groupBy(*BLOCK, "name_upper")
        .agg(F.min(F.struct((-F.col("score")).alias("neg"), F.col("hospital_id").alias("hid"))).alias("best"))
        .select(*BLOCK, "name_upper", F.col("best.hid").alias("fuzzy_hospital_id"), (-F.col("best.neg")).alias("fuzzy_score"))
    )


def with_match_labels(df: DataFrame, hospital_col: str) -> DataFrame:
    """Add the hospital and the labels of its match; ``__kind`` names the rule that was tried."""
    h = F.col(hospital_col)
    conf_s, meth_s, stat_s = model.STRICT
    conf_f, meth_f, stat_f = model.FUZZY
    conf_u, _, stat_u = model.UNMATCHED
    kind = F.col("__kind")
    return df.withColumns({
        "hospital_id": h,
        "match_confidence": F.when(h.isNull(), F.lit(conf_u)).when(kind == "strict", F.lit(conf_s)).otherwise(F.lit(conf_f)),
        "match_method": F.when(h.isNull(), F.lit(None).cast("string")).when(kind == "strict", F.lit(meth_s)).otherwise(F.lit(meth_f)),
        "resolution_status": F.when(h.isNull(), F.lit(stat_u)).when(kind == "strict", F.lit(stat_s)).otherwise(F.lit(stat_f)),
    })


def _ccn_link(ccn: str) -> Column:
    return F.concat(F.lit("ccn:"), ccn)


def _name_link(city: str | Column, state: str | Column, name: str | Column) -> Column:
    """One text for a signature; the lengths keep ``A, BC`` apart from ``AB, C``."""
    return F.concat(F.length(city), F.lit(":"), F.length(state), F.lit(":"), city, state, name)


def resolve(feed: DataFrame, master: DataFrame, threshold: int = model.FUZZY_THRESHOLD, scored: DataFrame | None = None,
            deliveries: DataFrame | None = None) -> DataFrame:
    """Resolve every row of a staged feed against the staged master, with name pairs ``scored`` before if given.

    ``deliveries`` are the staged rows that ``feed`` was picked from; its names are then read there, without
    picking again. Keeps all input columns and adds ``hospital_id, match_confidence, match_method,
    resolution_status``; exactly one output row per input row.
    """
    cols = [c for c in feed.columns if c != "hospital_id"]
    without_ccn = (feed if deliveries is None else deliveries).where(F.col("cms_provider_id").isNull())
    if scored is None:
        fuzzy_best = best_hospitals(name_signatures(without_ccn, "facility_name"), master, threshold)
    else:
        fuzzy_best = fuzzy_links(fuzzy_candidates(without_ccn, master, threshold, scored))
    links = strict_links(master).select(_ccn_link("cms_provider_id").alias("__link"), F.col("strict_hospital_id").alias("__hospital")).unionByName(
        fuzzy_best.select(_name_link(*BLOCK, "name_upper").alias("__link"), F.col("fuzzy_hospital_id").alias("__hospital")))
    has_ccn = F.col("cms_provider_id").isNotNull()
    link = F.when(has_ccn, _ccn_link("cms_provider_id")).otherwise(_name_link(_upper("city"), _upper("state_code"), _upper("facility_name")))
    # A row without any key meets no link; its own hash keeps such rows from gathering in one task.
    keyed = feed.select(*cols, F.coalesce(link, F.concat(F.lit("none:"), F.xxhash64(*cols))).alias("__link"),
                        F.when(has_ccn, F.lit("strict")).otherwise(F.lit("fuzzy")).alias("__kind"))
    # The links are few and one per key, so each task holds its share of them and the wide rows need no sorting.
    both = keyed.join(links.hint("shuffle_hash"), "__link", "left")
    added = ["hospital_id", "match_confidence", "match_method", "resolution_status"]
    return with_match_labels(both, "__hospital").select(*cols, *added)


def resolved_columns(df: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Project a resolved frame to the published resolved-feed columns (plus ``extra``)."""
    return df.select(*model.RESOLVED_COLUMNS, *(extra or []))


def load_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Staged feed and staged master read from a data folder."""
    return staged_safety_grades(read_safety_grades(spark, data_dir)), staged_hospitals(read_hospitals(spark, data_dir))
