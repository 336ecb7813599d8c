"""Offline video recommender: plays to labels, item vectors, similarity, candidates and samples.

Flow::

    catalog -> tag vocabulary -> item vectors -> similarity --+
    log -> valid plays -> popularity share -------------------+-> related items --+
                       -> user/hour seeds -------------------------------------------+-> candidates -> scoring lines
                       -> impression labels -> user history (with item ids) -> training lines

Plays are aggregated to (user, item) or (item) before they meet the catalog,
so the hot items and devices of the log are reduced map-side and the joins
see one row per key instead of one per play.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vireo.functions.text import MISSING_MARKER, split_tokens
from vireo.functions.time import ts_lit
from vireo.operators.relational import dense_index, top_k_per_group
from vireo.sources.catalog import read_catalog, typed_catalog, write_catalog
from vireo.sources.playlog import read_play_log, typed_play_events, with_play_fields, write_partitioned_by_ds
from vireo.sources.samples import write_samples
from vireo.sources.workspace import materialize, new_table_dir

# A play is an impression when it lasted longer than a minute.
IMPRESSION_MS = 60_000
# Half-open event-time splits: [start, end).
SPLITS = [
    ("train", "2018-01-01", "2018-01-18"),
    ("val", "2018-01-18", "2018-01-21"),
    ("test", "2018-01-21", "2018-01-23"),
]
# Window used for seeds and popularity: the training period.
SELECTION_WINDOW = ("2018-01-01", "2018-01-18")
SEEDS_PER_USER_HOUR = 10
RELATED_PER_ITEM = 100
# Items whose similarities a task computes at once, on either side.
ITEMS_PER_BLOCK = 1000
CANDIDATES_PER_USER_HOUR = 100
# Seeds whose lists a task merges at once.
SEEDS_PER_GROUP = 20_000
# Seeds that share one copy of each list when only the judgement of the merged lists is kept.
SEEDS_PER_JUDGED_GROUP = 500_000
# Text of sample lines that a task writes.
LINE_BYTES_PER_TASK = 32 << 20
# Tokens of the catalog that carry a boosted weight; every other token weighs 2.
BOOSTED_TOKENS = ["亲子", "越剧", "京剧", "少儿"]
BOOSTED_WEIGHT = 4
DEFAULT_WEIGHT = 2
MIN_TOKEN_COUNT = 2
# Movies a user already seeded in an hour are not recommended back in that hour.
EXCLUDED_SEED_TYPE = "movie"


# ---------------------------------------------------------------- loading

def load_play_events(spark: SparkSession, tables_dir: str, out_dir: str | None = None, quarantine_dir: str | None = None) -> DataFrame:
    """Write the typed player log by delivery date and return the stored table.

    Raw rows with an unparseable server time are written to ``quarantine_dir`` instead.
    """
    typed, quarantine = typed_play_events(read_play_log(spark, tables_dir))
    path = out_dir or new_table_dir(spark, "play_events")
    write_partitioned_by_ds(typed, path)
    write_partitioned_by_ds(quarantine, quarantine_dir or new_table_dir(spark, "play_events_quarantine"))
    return spark.read.schema(typed.schema).parquet(path).select(typed.columns)


def play_events_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw log rows whose server time cannot be parsed."""
    _, quarantine = typed_play_events(read_play_log(spark, tables_dir))
    return quarantine


def load_video_catalog(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return the typed catalog: one row per distinct line, nulls for missing markers, token lists."""
    path = out_dir or new_table_dir(spark, "video_catalog")
    write_catalog(typed_catalog(read_catalog(spark, tables_dir)), path)
    return spark.read.parquet(path)


def catalog_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (vid, videotype) pairs on exact text."""
    return read_catalog(spark, tables_dir).select("vid", "videotype").distinct()


def _finished_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid, parseable plays before the catalog join."""
    return (
        with_play_fields(read_play_log(spark, tables_dir))
        .filter(F.col("is_valid") & F.col("event_ts").isNotNull())
        .select("event_ts", "day", "hour", "hid", "vid", "play_ms")
    )


def valid_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finished, error-free plays of catalogued items with type, day, hour and duration."""
    plays = _finished_plays(spark, tables_dir)
    return plays.join(catalog_types(spark, tables_dir), "vid").select(
        "event_ts", "day", "hour", "hid", "vid", "videotype", "play_ms",
        F.coalesce(F.col("play_ms") > F.lit(IMPRESSION_MS), F.lit(False)).alias("impression"),
    )


def _in_window(start: str, end: str):
    return (F.col("event_ts") >= ts_lit(start)) & (F.col("event_ts") < ts_lit(end))


def _impression_flag():
    return F.when(F.col("play_ms") > F.lit(IMPRESSION_MS), 1).otherwise(0)


# ---------------------------------------------------------------- labels and popularity

def _split_of_event():
    split_col = F.lit(None).cast("string")
    for name, start, end in reversed(SPLITS):
        split_col = F.when(_in_window(start, end), F.lit(name)).otherwise(split_col)
    return split_col


def play_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One pass over the log: plays and impressions per (split, user, hour, item).

    Labels, seeds and popularity all derive from this aggregate, so the log
    is scanned and shuffled once; the aggregate is far smaller than the log
    (map-side partial aggregation collapses the hot items and devices).
    Plays outside every split are dropped; null users are kept for popularity.
    """
    return (
        _finished_plays(spark, tables_dir)
        .withColumn("split", _split_of_event())
        .filter(F.col("split").isNotNull())
        .groupBy("split", "hid", "hour", "vid")
        .agg(F.count(F.lit(1)).alias("plays"), F.sum(_impression_flag()).cast("bigint").alias("impressions"))
    )


def _counts(spark, tables_dir, counts):
    return counts if counts is not None else play_counts(spark, tables_dir)


def impression_labels(spark: SparkSession, tables_dir: str, counts: DataFrame | None = None) -> DataFrame:
    """Per split, user and catalogued item: impressions and a 0/1 label."""
    per_pair = (
        _counts(spark, tables_dir, counts)
        .filter(F.col("hid").isNotNull())
        .groupBy("split", "hid", "vid")
        .agg(F.sum("impressions").alias("impressions"))
    )
    # One play counts once per catalogued type of its item.
    type_counts = catalog_types(spark, tables_dir).groupBy("vid").agg(F.count(F.lit(1)).alias("n_types"))
    return per_pair.join(type_counts, "vid").select(
        "split", "hid", "vid",
        (F.col("impressions") * F.col("n_types")).cast("bigint").alias("impression_count"),
        F.when(F.col("impressions") > 0, 1).otherwise(0).cast("int").alias("label"),
    )


def _selection(counts: DataFrame) -> DataFrame:
    """Counts of the selection window (it coincides with the training split)."""
    assert SELECTION_WINDOW == (SPLITS[0][1], SPLITS[0][2])
    return counts.filter(F.col("split") == SPLITS[0][0])


def item_popularity_share(spark: SparkSession, tables_dir: str, counts: DataFrame | None = None) -> DataFrame:
    """Impressions per item in the selection window and its share of its type's impressions."""
    per_item = _selection(_counts(spark, tables_dir, counts)).groupBy("vid").agg(F.sum("impressions").cast("bigint").alias("vid_impression_count"))
    typed = per_item.join(catalog_types(spark, tables_dir), "vid")
    totals = typed.groupBy("videotype").agg(F.sum("vid_impression_count").alias("total_impression_count"))
    return typed.join(totals, "videotype").select(
        "videotype", "vid", "vid_impression_count",
        F.col("total_impression_count").cast("bigint").alias("total_impression_count"),
        F.try_divide(F.col("vid_impression_count"), F.nullif(F.col("total_impression_count"), F.lit(0))).cast("double").alias("impression_score"),
    )


def user_hour_seeds(spark: SparkSession, tables_dir: str, k: int = SEEDS_PER_USER_HOUR, counts: DataFrame | None = None) -> DataFrame:
    """Top-k items per (user, hour of day, item type) by impressions in the selection window."""
    per_item = (
        _selection(_counts(spark, tables_dir, counts))
        .filter(F.col("hid").isNotNull())
        .groupBy("hid", "hour", "vid")
        .agg(F.sum("impressions").cast("bigint").alias("impression_count"))
    )
    typed = per_item.join(catalog_types(spark, tables_dir), "vid")
    ranked = top_k_per_group(typed, ["hid", "hour", "videotype"], [F.desc("impression_count"), F.asc("vid")], k)
    return ranked.select("hid", F.col("hour").cast("int").alias("hour"), "videotype", "vid", "impression_count", F.col("rank").cast("int").alias("rank"))


# ---------------------------------------------------------------- vocabulary and vectors

def _line_tokens(lines: DataFrame) -> DataFrame:
    """One row per token occurrence: the sentinel once per line, then category, then tags."""
    tokens = F.concat(F.array(F.lit(MISSING_MARKER)), split_tokens("category"), split_tokens("taginfo"))
    return lines.select("videotype", "vid", F.explode(tokens).alias("token"))


def _token_weight():
    return F.when(F.col("token").isin(*BOOSTED_TOKENS), F.lit(BOOSTED_WEIGHT)).otherwise(F.lit(DEFAULT_WEIGHT)).cast("int")


def tag_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per item type: tokens used at least twice, 0-based index by falling count, and weight."""
    counts = (
        _line_tokens(read_catalog(spark, tables_dir))
        .groupBy("videotype", "token")
        .agg(F.count(F.lit(1)).alias("token_count"))
        .filter(F.col("token_count") >= MIN_TOKEN_COUNT)
    )
    w = Window.partitionBy("videotype").orderBy(F.desc("token_count"), F.asc("token"))
    return counts.select(
        "videotype", "token", "token_count",
        (F.row_number().over(w) - 1).cast("int").alias("idx"),
        _token_weight().alias("weight"),
    )


def item_tag_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sparse weighted token vector of each (type, item) over its type's vocabulary."""
    vocab = tag_vocabulary(spark, tables_dir).select("videotype", "token", "idx", "weight")
    lines = read_catalog(spark, tables_dir).dropDuplicates()
    return (
        _line_tokens(lines)
        .join(vocab, ["videotype", "token"])
        .groupBy("videotype", "vid", "idx")
        .agg(F.sum("weight").cast("bigint").alias("weight"))
        .filter(F.col("weight") > 0)
    )


def _item_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each (type, item) with its tokens, their weights in the same order, and its norm; items without tokens have no vector."""
    entries = F.sort_array(F.collect_list(F.struct("idx", "weight")))
    vectors = item_tag_vectors(spark, tables_dir).groupBy("videotype", "vid").agg(
        entries.alias("_e"), F.sqrt(F.sum(F.col("weight") * F.col("weight")).cast("double")).alias("norm")
    )
    return materialize(vectors.select("videotype", "vid", F.col("_e.idx").alias("idx"), F.col("_e.weight").alias("weight"), "norm"), "item-vectors")


def _dense(group: pd.DataFrame, tokens: np.ndarray) -> np.ndarray:
    """Token weights of the group's items, one row each, for the given sorted tokens only."""
    idx, weight = np.concatenate(group["idx"].to_numpy()), np.concatenate(group["weight"].to_numpy())
    row = np.repeat(np.arange(len(group)), group["idx"].map(len))
    at = np.searchsorted(tokens, idx).clip(max=len(tokens) - 1)
    known = tokens[at] == idx
    out = np.zeros((len(group), len(tokens)))
    out[row[known], at[known]] = weight[known]
    return out


def _best_scores(items: DataFrame, shared: DataFrame, k: int) -> DataFrame:
    """For each item, its k best neighbours of each chunk of ``shared``: similarity x share.

    Items are compared in blocks, so a task holds one block and one chunk, whatever the size of a type.
    """
    blocks = items.groupBy("videotype").agg(F.ceil(F.count(F.lit(1)) / F.lit(ITEMS_PER_BLOCK)).alias("_blocks"))
    asked = items.join(blocks, "videotype").withColumn("_block", F.pmod(F.xxhash64("vid"), F.col("_blocks"))).drop("_blocks")
    chunks = shared.select("videotype", F.floor((F.col("place") - 1) / ITEMS_PER_BLOCK).alias("_chunk")).distinct()
    asked = asked.join(chunks, "videotype")
    offered = shared.withColumn("_chunk", F.floor((F.col("place") - 1) / ITEMS_PER_BLOCK)).join(blocks, "videotype")
    offered = offered.withColumn("_block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_blocks") - 1))).drop("_blocks", "place")

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"videotype": [], "vid": [], "vid_rec": [], "rankscore": []})
        # In text order, a stable sort settles equal scores.
        right = right.sort_values("vid", key=lambda v: v.str.encode("utf-8"), ignore_index=True)
        tokens = np.unique(np.concatenate(right["idx"].to_numpy()))
        dot = _dense(left, tokens) @ _dense(right, tokens).T
        score = dot / (left["norm"].to_numpy()[:, None] * right["norm"].to_numpy()) * right["share"].to_numpy()
        score[dot == 0] = -1
        best = np.argsort(-score, axis=1, kind="stable")[:, :k]
        row = np.repeat(np.arange(len(left)), best.shape[1])
        found = pd.DataFrame({
            "videotype": left["videotype"].iloc[0], "vid": left["vid"].to_numpy()[row],
            "vid_rec": right["vid"].to_numpy()[best.ravel()], "rankscore": np.take_along_axis(score, best, axis=1).ravel(),
        })
        return found[found["rankscore"] >= 0]

    keys = ["videotype", "_block", "_chunk"]
    return asked.groupBy(*keys).cogroup(offered.groupBy(*keys)).applyInPandas(compare, "videotype string, vid string, vid_rec string, rankscore double")


def related_items(spark: SparkSession, tables_dir: str, k: int = RELATED_PER_ITEM, counts: DataFrame | None = None, depth: int | None = None) -> DataFrame:
    """Per item, the k same-type items with the highest similarity x popularity share.

    Similarity is at most 1, so no neighbour scores more than its share.  An item is compared with
    the ``depth`` most popular items of its type (ten times ``k`` unless given) and is done once its k-th score
    exceeds the next share; the others go on four times deeper.  So the pairs compared grow with the
    number of items, not with its square, and no neighbour is missed.
    """
    items = _item_vectors(spark, tables_dir)
    share = item_popularity_share(spark, tables_dir, counts).filter(F.col("impression_score").isNotNull())
    shared = materialize(items.join(share.select("videotype", "vid", F.col("impression_score").alias("share")), ["videotype", "vid"]), "item-shares")
    popular = [F.desc("share"), F.asc("vid")]
    done, best, more, read, depth = None, None, items, 0, depth or 10 * k
    while True:
        heads = materialize(top_k_per_group(shared, ["videotype"], popular, depth + 1, "place").filter(F.col("place") > read), "popular-items")
        found = _best_scores(more, heads.filter(F.col("place") <= depth), k)
        found = found if best is None else found.unionByName(best.join(more.select("videotype", "vid"), ["videotype", "vid"], "left_semi").drop("rank"))
        best = materialize(top_k_per_group(found, ["videotype", "vid"], [F.desc("rankscore"), F.asc("vid_rec")], k), "neighbours")
        done = best if done is None else done.join(more.select("videotype", "vid"), ["videotype", "vid"], "left_anti").unionByName(best)
        # Items without a share come last, in text order, and all score 0: of them the first ones are the best.
        unread = heads.filter(F.col("place") == depth + 1).select("videotype", F.col("share").alias("bound"))
        last = best.filter(F.col("rank") == k).select("videotype", "vid", F.col("rankscore").alias("least"))
        # Rounding may lift a similarity a little over 1.
        is_open = F.col("least").isNull() | ((F.col("bound") > 0) & (F.col("least") <= F.col("bound") * (1 + 1e-9)))
        more = materialize(more.join(unread, "videotype").join(last, ["videotype", "vid"], "left").filter(is_open).select(items.columns), "open-items")
        if more.isEmpty():
            break
        read, depth = depth, depth * 4
    # An item listed under two types keeps the higher score of a pair.
    pairs = done.repartition("vid").groupBy("vid", "vid_rec").agg(F.max("rankscore").alias("rankscore"))
    ranked = top_k_per_group(pairs, ["vid"], [F.desc("rankscore"), F.asc("vid_rec")], k)
    return ranked.select("vid", "vid_rec", "rankscore", F.col("rank").cast("int").alias("rank"))


# ---------------------------------------------------------------- ids, history, samples

def item_id_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense ids 1..N of distinct vids in text order (field 1) and the same ids + N (field 2)."""
    vids = read_catalog(spark, tables_dir).select("vid").distinct()
    indexed = dense_index(vids, "vid", "pos")
    # N comes from a global aggregate: exactly one row, so broadcasting it is bounded.
    n = vids.agg(F.count(F.lit(1)).alias("n")).withColumn("_one", F.lit(1))
    with_n = indexed.withColumn("_one", F.lit(1)).join(F.broadcast(n), "_one")
    return with_n.select(
        "vid",
        F.explode(F.array(F.lit(1), F.lit(2))).alias("encodingtype"),
        "pos", "n",
    ).select(
        "vid", F.col("encodingtype").cast("int").alias("encodingtype"),
        F.when(F.col("encodingtype") == 1, F.col("pos")).otherwise(F.col("pos") + F.col("n")).cast("bigint").alias("encodingid"),
        (F.col("n") * 2).cast("bigint").alias("max_encodingid"),
    )


def _ids(encoding: DataFrame, field: int, name: str) -> DataFrame:
    return encoding.filter(F.col("encodingtype") == field).select("vid", F.col("encodingid").alias(name))


def user_history_features(spark: SparkSession, tables_dir: str, labels: DataFrame | None = None, encoding: DataFrame | None = None) -> DataFrame:
    """Per user, the sorted set of '2:<id>:<impressions>' features from the training split."""
    labels = labels if labels is not None else impression_labels(spark, tables_dir)
    encoding = encoding if encoding is not None else item_id_encoding(spark, tables_dir)
    feats = (
        labels.filter(F.col("split") == "train")
        .join(_ids(encoding, 2, "id2"), "vid")
        .select("hid", F.format_string("2:%d:%d", F.col("id2"), F.col("impression_count")).alias("feature"))
    )
    return (
        feats.groupBy("hid")
        .agg(F.array_sort(F.collect_set("feature")).alias("history"))
        .select("hid", "history", F.array_join("history", " ").alias("history_text"))
    )


def _with_history(pairs: DataFrame, history: DataFrame) -> DataFrame:
    """Join (user, item) rows with the user's history; a user with much to write is dealt to several tasks.

    ``pairs`` and ``history`` are stored tables, so the long rows made here need not be stored again.
    """
    size = F.count(F.lit(1)) * F.first("_size")
    volume = pairs.join(history.select("hid", F.length("history_text").alias("_size")), "hid").groupBy("hid").agg(size.alias("_bytes"))
    volume = materialize(volume.select("hid", "_bytes", F.ceil(F.greatest("_bytes", F.lit(1)) / LINE_BYTES_PER_TASK).alias("_parts")), "line-volume")
    tasks = max(history.sparkSession.sparkContext.defaultParallelism, (volume.agg(F.sum("_bytes")).first()[0] or 0) // LINE_BYTES_PER_TASK)
    dealt = pairs.join(volume.select("hid", "_parts"), "hid").withColumn("_part", F.pmod(F.xxhash64("vid"), F.col("_parts"))).drop("_parts")
    copies = history.select("hid", "history_text").join(volume.select("hid", "_parts"), "hid").select(
        "hid", "history_text", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_parts") - 1)).alias("_part")
    )
    return dealt.repartition(tasks, "hid", "_part").join(copies, ["hid", "_part"]).drop("_part")


def training_samples(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Labelled sample lines '<label> 1:<id>:1 <history>%<hid>_<vid>' for every split.

    The lines are also written as one gzipped text output per split to ``out_dir``, or a new folder.
    """
    labels = materialize(impression_labels(spark, tables_dir))
    encoding = materialize(item_id_encoding(spark, tables_dir))
    history = materialize(user_history_features(spark, tables_dir, labels, encoding), "histories")
    pairs = materialize(labels.join(_ids(encoding, 1, "id1"), "vid").select("split", "hid", "vid", "label", "id1"), "labelled-pairs")
    samples = _with_history(pairs, history).select(
        "split", "hid", "vid", "label",
        F.concat(F.col("label").cast("string"), F.lit(" 1:"), F.col("id1").cast("string"), F.lit(":1 "), "history_text", F.lit("%"), "hid", F.lit("_"), "vid").alias("line"),
    )
    write_training_samples(samples, out_dir or new_table_dir(spark, "sample_lines"))
    return samples


def write_training_samples(samples: DataFrame, out_dir: str) -> None:
    """One gzipped text output per split (``<out_dir>/<split>``); a rerun replaces the output."""
    for name, path in zip([name for name, _, _ in SPLITS], sample_paths(out_dir)):
        write_samples(samples.filter(F.col("split") == name), path)


def sample_paths(out_dir: str) -> list[str]:
    """The folders of text that ``write_training_samples`` leaves in ``out_dir``."""
    return [os.path.join(out_dir, name) for name, _, _ in SPLITS]


def _merge_lists(seeds: pd.DataFrame, lists: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best items per (user, hour) over the lists of its seeds, without movies among them."""
    at = pd.Index(lists["seed"]).get_indexer(seeds["vid"]) if len(lists) else np.full(len(seeds), -1)
    user_hour = seeds.groupby(["hid", "hour"]).ngroup().to_numpy()
    movie = (seeds["videotype"] == EXCLUDED_SEED_TYPE).to_numpy()
    if (at < 0).all():
        return pd.DataFrame({"hid": [], "hour": [], "vid": [], "rankscore": [], "rank": []})
    # Items become numbers in text order, which settles equal scores.
    size = lists["vids"].map(len).to_numpy()
    codes, vids = pd.factorize(np.concatenate([*lists["vids"], seeds["vid"].to_numpy()[movie]]))
    order = sorted(range(len(vids)), key=lambda i: vids[i].encode("utf-8"))
    place = np.empty(len(vids), np.int64)
    place[order] = np.arange(len(vids))
    codes, vids = place[codes], vids[order]
    scores = np.concatenate(lists["scores"].to_numpy())
    seeded = user_hour[movie] * len(vids) + codes[size.sum() :]
    # Every seed's list, one after another.
    used = np.flatnonzero(at >= 0)
    first, length = (np.cumsum(size) - size)[at[used]], size[at[used]]
    entry = np.repeat(first - np.cumsum(length) + length, length) + np.arange(length.sum())
    pair, score = np.repeat(user_hour[used], length) * len(vids) + codes[entry], scores[entry]
    kept = ~np.isin(pair, seeded)
    pair, score = pair[kept], score[kept]
    # An item in several lists keeps its highest score.
    by = np.lexsort((-score, pair))
    by = by[np.r_[True, np.diff(pair[by]) != 0][: len(by)]]
    by = by[np.lexsort((pair[by], -score[by], pair[by] // len(vids)))]
    group = pair[by] // len(vids)
    rank = np.arange(len(by)) - np.searchsorted(group, group) + 1
    by, group, rank = by[rank <= k], group[rank <= k], rank[rank <= k]
    row = np.zeros(user_hour.max() + 1, np.int64)
    row[user_hour] = np.arange(len(seeds))
    user = seeds.iloc[row[group]]
    return pd.DataFrame({"hid": user["hid"].to_numpy(), "hour": user["hour"].to_numpy(), "vid": vids[pair[by] % len(vids)], "rankscore": score[by], "rank": rank})


def _judge_lists(seeds: pa.Table, lists: pa.Table, lengths: Sequence[int]) -> pa.Table:
    """Merge the lists of ``seeds`` for a few users at a time and count what is recommended and watched, one row each time.

    Rows of ``seeds`` without an hour are the items that a user watched later.
    """
    rows = seeds.to_pandas()
    later, rows = rows.loc[rows["hour"].isna(), ["hid", "vid"]], rows[rows["hour"].notna()].sort_values("hid", ignore_index=True)
    # Users stay whole: a slice ends with the user who fills it.
    begin = np.flatnonzero(rows["hid"] != rows["hid"].shift())
    part = np.repeat(begin // SEEDS_PER_GROUP, np.diff(np.r_[begin, len(rows)]))
    counts = []
    for _, some in rows.groupby(part):
        needed = lists.filter(pc.is_in(lists["seed"], pa.array(some["vid"].unique()))).to_pandas()
        if needed.empty:
            continue
        best = _merge_lists(some.reset_index(drop=True), needed, max(lengths)).groupby(["hid", "vid"], sort=False)["rank"].min().reset_index()
        relevant = later[later["hid"].isin(best["hid"].unique())]
        best = best[best["hid"].isin(relevant["hid"].unique())]
        hits = best.merge(relevant, on=["hid", "vid"])
        row = {"users": relevant["hid"].nunique(), "relevant": len(relevant)}
        for k in lengths:
            found = hits[hits["rank"] <= k]
            row |= {f"recommended_{k}": int((best["rank"] <= k).sum()), f"hits_{k}": len(found), f"users_hit_{k}": found["hid"].nunique()}
        counts.append(row)
    return pa.Table.from_pylist(counts, pa.schema([(name, pa.int64()) for name in _judged_columns(lengths)]))


def _judged_columns(lengths: Sequence[int]) -> list[str]:
    return ["users", "relevant", *[f"{name}_{k}" for k in lengths for name in ("recommended", "hits", "users_hit")]]


def recommendation_candidates(
    spark: SparkSession, tables_dir: str, k: int = CANDIDATES_PER_USER_HOUR, counts: DataFrame | None = None,
    later: DataFrame | None = None, lengths: Sequence[int] = (),
) -> DataFrame:
    """Per (user, hour): up to k related items of the user's seeds, minus movies already seeded.

    Users are dealt into groups, and each group gets the list of a seed once, however many of its users share it.
    With ``later``, distinct (hid, vid) pairs that users watched afterwards, the merged lists are judged where they
    are made: only counts for each of ``lengths`` are returned, over the users that have both.
    """
    counts = counts if counts is not None else materialize(play_counts(spark, tables_dir))
    seeds = user_hour_seeds(spark, tables_dir, counts=counts)
    if later is not None:
        seeds = seeds.join(later.select("hid").distinct(), "hid", "left_semi")
    seeds = materialize(seeds, "seeds")
    related = related_items(spark, tables_dir, counts=counts)
    lists = related.groupBy(F.col("vid").alias("seed")).agg(F.collect_list("vid_rec").alias("vids"), F.collect_list("rankscore").alias("scores"))
    if later is None:
        groups = max(1, round(seeds.count() / SEEDS_PER_GROUP))
    else:
        groups = max(spark.sparkContext.defaultParallelism, round(seeds.count() / SEEDS_PER_JUDGED_GROUP))
    group = F.pmod(F.xxhash64("hid"), F.lit(groups)).alias("_group")
    dealt = seeds.select("hid", "hour", "vid", "videotype", group)
    needed = dealt.select(F.col("_group").alias("_to"), F.col("vid").alias("seed")).distinct().join(lists, "seed")
    if later is not None:
        dealt = dealt.unionByName(later.select("hid", "vid", group), allowMissingColumns=True)

        def judge(left: pa.Table, right: pa.Table) -> pa.Table:
            return _judge_lists(left, right, lengths)

        return dealt.groupBy("_group").cogroup(needed.groupBy("_to")).applyInArrow(judge, ", ".join(f"{name} bigint" for name in _judged_columns(lengths)))

    def merge(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        return _merge_lists(left, right, k)

    return dealt.groupBy("_group").cogroup(needed.groupBy("_to")).applyInPandas(merge, "hid string, hour int, vid string, rankscore double, rank int")


def recommendation_backtest(spark: SparkSession, tables_dir: str, lengths: tuple[int, ...] = (10, 50, 100)) -> DataFrame:
    """Precision, recall and hit rate of the recommendation lists against what users watched in the days after.

    An item counts at the best rank it has in any of a user's hours.  Only users with
    recommendations and later impressions are judged; every list length has a row.
    """
    counts = materialize(play_counts(spark, tables_dir), "play-counts")
    labels = impression_labels(spark, tables_dir, counts)
    later = materialize(labels.filter(F.col("split").isin("val", "test") & (F.col("label") == 1)).select("hid", "vid").distinct(), "watched-later")
    judged = recommendation_candidates(spark, tables_dir, k=max(lengths), counts=counts, later=later, lengths=lengths)
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
    rows = judged.agg(total("users").alias("users"), total("relevant").alias("relevant"), F.array(*[
        F.struct(F.lit(k).alias("k"), total(f"recommended_{k}").alias("recommended"), total(f"hits_{k}").alias("hits"), total(f"users_hit_{k}").alias("_hit"))
        for k in lengths
    ]).alias("_k")).select("users", "relevant", F.inline("_k"))
    ratio = lambda part, whole: F.when(F.col(whole) > 0, F.col(part) / F.col(whole))
    return rows.select(
        "k", "users", "recommended", "relevant", "hits",
        ratio("hits", "recommended").alias("precision"), ratio("hits", "relevant").alias("recall"), ratio("_hit", "users").alias("hit_rate"),
    )


def scoring_samples(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, counts: DataFrame | None = None, candidates: DataFrame | None = None
) -> DataFrame:
    """Unlabelled lines per recommended (user, item), carrying the hours it was recommended for.

    The lines are also written as gzipped text to ``out_dir``, or a new folder; a rerun replaces them.
    """
    counts = counts if counts is not None else materialize(play_counts(spark, tables_dir))
    candidates = candidates if candidates is not None else recommendation_candidates(spark, tables_dir, counts=counts)
    encoding = materialize(item_id_encoding(spark, tables_dir))
    history = materialize(user_history_features(spark, tables_dir, impression_labels(spark, tables_dir, counts), encoding), "histories")
    hours = candidates.groupBy("hid", "vid").agg(F.array_sort(F.collect_set("hour")).alias("hours"))
    pairs = materialize(hours.join(_ids(encoding, 1, "id1"), "vid").select("hid", "vid", "hours", "id1"), "recommended-pairs")
    samples = _with_history(pairs, history).select(
        "hid", "vid", "hours",
        F.concat(
            F.lit("0 1:"), F.col("id1").cast("string"), F.lit(":1 "), "history_text", F.lit("%"), "hid", F.lit("_"), "vid", F.lit("_"),
            F.array_join(F.transform("hours", lambda h: h.cast("string")), ";"),
        ).alias("line"),
    )
    write_samples(samples, out_dir or new_table_dir(spark, "scoring_lines"))
    return samples


def recommender_batch_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole offline run.  Writes its outputs to ``out_dir``, or a new folder, and
    returns a summary: one row per output with its row count."""
    out_dir = out_dir or new_table_dir(spark, "recommender")
    samples = training_samples(spark, tables_dir, os.path.join(out_dir, "samples"))
    counts, lists = materialize(play_counts(spark, tables_dir), "play-counts"), os.path.join(out_dir, "candidates")
    candidates = recommendation_candidates(spark, tables_dir, counts=counts)
    candidates.write.mode("overwrite").parquet(lists)
    stored = spark.read.schema(candidates.schema).parquet(lists)
    scoring = scoring_samples(spark, tables_dir, os.path.join(out_dir, "scoring"), counts, stored)
    tag_vocabulary(spark, tables_dir).write.mode("overwrite").parquet(os.path.join(out_dir, "vocabulary"))
    item_id_encoding(spark, tables_dir).write.mode("overwrite").parquet(os.path.join(out_dir, "item_ids"))
    parts = [samples.groupBy(F.concat(F.lit("samples_"), F.col("split")).alias("output")).agg(F.count(F.lit(1)).alias("rows"))]
    parts.append(scoring.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("scoring").alias("output"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
