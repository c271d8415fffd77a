"""Format reply trees as conversations for fine-tuning, using only DataFrame functions.

The chat template is ``<s>``, then ``<|role|>``, a newline, the text, ``</s>`` and a newline for
each turn. Control strings in roles and texts are escaped with a backslash after their first
character, so a message can't inject a turn; other text is unchanged.

Paths are built and ranked using only ids and scores. The texts are read afterwards and shuffled
once, directly to the task that formats them.
"""

from __future__ import annotations

import re
from codecs import BOM_UTF32_BE
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    decode,
    desc,
    encode,
    expr,
    inline,
    length,
    lit,
    nanvl,
    regexp_replace,
    row_number,
    shiftright,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    zeroifnull,
)

from tripmart.operators.frames import with_columns_computed_once, union_all
from tripmart.operators.joins import MIN_HOT_KEY_FRACTION, MIN_SPLIT_ROWS, lookup_join
from tripmart.operators.running import SLICE_BITS, with_running_totals
from tripmart.storage.scratch import materialize, materialize_with_count

OPENING = "<s>"
ROLE_START = "<|"
ROLE_END = "|>\n"
TURN_END = "</s>\n"
TRAINED_ROLE = "assistant"

# This template's markers, and the instruction markers that many tokenizers reserve.
CONTROL_STRINGS = ("<s>", "</s>", "<|", "|>", "[INST]", "[/INST]")

# Matches the first character of a control string, however many times it has been escaped.
CONTROL_START = "|".join(
    rf"{re.escape(control[0])}(?=\\*+{re.escape(control[1:])})"
    for control in CONTROL_STRINGS
)

MESSAGE_KEY = ["conv_id", "message_id"]
BRANCH_KEY = ["conv_id", "branch"]

# Sentinel for null turn numbers, so they sort last.
LAST_TURN = (1 << 63) - 1


def escape(text: Column) -> Column:
    """Insert a backslash into each control string, including those already escaped.

    The regex is slow, so it only runs on texts with a character that can start a control string.
    """
    start_chars = sorted({control[0] for control in CONTROL_STRINGS})
    escaped = regexp_replace(text, f"({CONTROL_START})", r"$1\\")
    return when(reduce(or_, map(text.contains, start_chars)), escaped).otherwise(text)


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    unescaped = regexp_replace(text, rf"({CONTROL_START})\\", "$1")
    return when(text.contains("\\"), unescaped).otherwise(text)


def format_reply_trees(
    messages: DataFrame, branches: int = 1, max_turns: int | None = None
) -> DataFrame:
    """Format the top ``branches`` root-to-leaf paths of each tree as one conversation each.

    Messages have ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``.
    Paths are ranked by mean score, with ties broken by longer path, then by smaller leaf id.

    Each output row has ``conv_id``, the path's 1-based rank as ``branch``, its ``score``, the
    ``formatted`` text and the ``loss_spans`` covering the assistant's texts, as 0-based,
    end-exclusive code point offsets. A large tree is distributed across tasks; only its selected
    paths are co-located. With ``max_turns`` those are distributed too: a longer path is split into
    multiple rows, each a standalone conversation with a 0-based ``part`` index.

    Null roles and texts are treated as empty, and null or NaN scores as 0. Texts are never
    truncated. A message with a null or unknown parent is a root. Messages missing either id are
    dropped, as are those on or below a cycle, which are unreachable from any root. Rows with the
    same ids are deduplicated, keeping the highest score. Other columns are ignored, and empty
    input returns no rows.
    """
    score = zeroifnull(nanvl(col("score").cast("double"), lit(0.0)))
    dedup_order = struct((0 - score).alias("cost"), "parent_id").alias("preference")
    contents = messages.select(*MESSAGE_KEY, dedup_order, "role", "text").dropna(
        subset=MESSAGE_KEY
    )
    preferred = F.min("preference")
    edges = contents.groupBy(*MESSAGE_KEY).agg(
        preferred["parent_id"].alias("parent_id"),
        (0 - preferred["cost"]).alias("score"),
    )
    turns = _join_best_paths(edges, contents, branches, max_turns)
    dedup_window = Window.partitionBy(*BRANCH_KEY, "lane", "depth").orderBy(
        "preference", "role", "text"
    )
    return _format_turns(
        turns.withColumn("copy", row_number().over(dedup_window)).filter("copy = 1")
    )


def format_conversations(turns: DataFrame, max_turns: int | None = None) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as in ``format_reply_trees``.

    Each turn's parent is the preceding turn, forming a single-branch tree. All rows with a
    ``conv_id`` are kept, including duplicates. Null turns sort last. Rows with the same turn number
    are ordered by role and then text, nulls last, and count once towards ``max_turns``.
    """
    message_id = coalesce(col("turn").cast("long"), lit(LAST_TURN)).alias("message_id")
    contents = turns.select("conv_id", message_id, "role", "text").dropna(
        subset=MESSAGE_KEY
    )
    message_keys = contents.select(*MESSAGE_KEY).distinct()
    slice_id = shiftright("message_id", SLICE_BITS)
    edges = with_running_totals(
        message_keys, ["conv_id"], ["message_id"], [], slice_id
    ).select(
        *MESSAGE_KEY,
        col("previous_message_id").alias("parent_id"),
        lit(0.0).alias("score"),
    )
    return _format_turns(_join_best_paths(edges, contents, 1, max_turns))


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into the original ``role`` and ``text`` of each turn."""

    def split_role_and_text(formatted_turn: Column) -> Column:
        return split(
            substr(formatted_turn, lit(len(ROLE_START) + 1)), re.escape(ROLE_END), 2
        )

    def to_turn_struct(parts: Column) -> Column:
        return struct(
            unescape(parts[0]).alias("role"), unescape(parts[1]).alias("text")
        )

    formatted_turns = split(
        substr(formatted, lit(len(OPENING) + 1)), re.escape(TURN_END)
    )
    return transform(
        transform(array_remove(formatted_turns, ""), split_role_and_text),
        to_turn_struct,
    )


def with_loss_text(conversations: DataFrame) -> DataFrame:
    """Add ``loss_text``: the text of all loss spans, unescaped and concatenated in order."""

    def extract_span(span: Column) -> Column:
        span_bytes = substring(
            "_wide", 4 * span["start"] + 1, 4 * (span["end"] - span["start"])
        )
        # The decoder strips a leading byte order mark, so prepend one to preserve any in the text.
        return decode(concat(lit(BOM_UTF32_BE), span_bytes), "UTF-32")

    # UTF-32 is fixed-width, so a span can be sliced without scanning the preceding text.
    encoded = with_columns_computed_once(
        conversations, _wide=encode("formatted", "UTF-32")
    )
    loss_text = array_join(
        transform(transform("loss_spans", extract_span), unescape), ""
    )
    return encoded.withColumn("loss_text", loss_text).drop("_wide")


def _join_best_paths(
    edges: DataFrame, contents: DataFrame, branches: int, max_turns: int | None
) -> DataFrame:
    """Join contents to the selected paths, adding ``branch``, ``score``, ``depth`` and ``part``.

    The result is partitioned by ``conv_id`` and the sub-partition key ``lane``. A non-skewed tree
    has a single lane, which co-locates its contents and paths. A skewed tree has one lane per part,
    and its contents are first filtered to the selected messages by a join on the message key.
    """
    if branches < 1 or max_turns is not None and max_turns < 1:
        raise ValueError(
            "there must be at least one branch, and at least one turn in a row"
        )
    edges, edge_count = materialize_with_count(edges)
    is_skewed = col("conv_id").isin(_find_skewed_trees(edges, edge_count))
    part = expr(f"(depth - 1) DIV {max_turns or LAST_TURN}")
    paths = materialize(_select_best_paths(edges, branches))
    paths = paths.withColumns(
        {"part": part, "lane": when(is_skewed, part).otherwise(0)}
    )

    selected_keys = paths.filter(is_skewed).select(*MESSAGE_KEY, "lane").distinct()
    path_position = struct("branch", "score", "depth", "part").alias("place")
    combined = union_all(
        [
            contents.filter(~is_skewed).withColumn("lane", lit(0)),
            contents.filter(is_skewed).join(selected_keys, MESSAGE_KEY),
            paths.select(*MESSAGE_KEY, "lane", path_position),
        ]
    ).repartition("conv_id", "lane")
    path_positions = collect_list("place").over(
        Window.partitionBy("conv_id", "lane", "message_id")
    )
    joined = combined.withColumn("places", path_positions).filter(col("place").isNull())
    return joined.select(*contents.columns, "lane", inline("places"))


def _find_skewed_trees(edges: DataFrame, edge_count: int) -> list:
    """Return ids of trees over ``MIN_HOT_KEY_FRACTION`` of all messages, which bounds the list."""
    tree_sizes = edges.groupBy("conv_id").count()
    skewed_trees = tree_sizes.filter(
        col("count") > max(MIN_HOT_KEY_FRACTION * edge_count, MIN_SPLIT_ROWS)
    )
    return [conv_id for conv_id, _ in skewed_trees.collect()]


def _select_best_paths(edges: DataFrame, branches: int) -> DataFrame:
    """Return the messages on each tree's top paths, with ``branch``, ``score`` and ``depth``."""
    path_totals, jump_tables = _accumulate_path_scores(edges)
    parents = edges.select("conv_id", col("parent_id").alias("message_id")).distinct()
    leaves = path_totals.join(parents, MESSAGE_KEY, "anti").withColumn(
        "score", expr("total / depth")
    )
    rank_window = Window.partitionBy("conv_id").orderBy(
        desc("score"), desc("depth"), MESSAGE_KEY[1]
    )
    ranked = leaves.withColumn("branch", row_number().over(rank_window))
    top_leaves = ranked.filter(col("branch") <= branches).select(
        *MESSAGE_KEY, "branch", "score", "depth"
    )
    return _expand_paths(top_leaves, jump_tables)


def _accumulate_path_scores(edges: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Compute the ``depth`` and ``total`` score of the path to each message by pointer doubling.

    Each self-join adds the totals accumulated by a message's ``ancestor``, so the number of joins
    is logarithmic in the maximum depth. Messages that have reached their root aren't materialized
    again. Also returns jump tables of the ancestors 1, 2, 4, ... levels up.
    """
    paths = edges.select(
        *MESSAGE_KEY,
        col("parent_id").alias("ancestor"),
        lit(1).cast("long").alias("depth"),
        col("score").alias("total"),
    )
    is_pending = col("ancestor").isNotNull()
    resolved = paths.filter(~is_pending)
    jump_tables = []
    pending_count = paths.filter(is_pending).count()
    previous_count = None
    while pending_count not in (0, previous_count):
        pending = paths.filter(is_pending)
        jump_tables.append(pending.select(*MESSAGE_KEY, "ancestor"))
        ancestors = resolved.union(pending)
        ancestors = ancestors.toDF(
            "conv_id", "ancestor", "next", "more_depth", "more_total"
        )
        extended = lookup_join(pending, ancestors, ["conv_id", "ancestor"]).select(
            *MESSAGE_KEY,
            col("next").alias("ancestor"),
            (col("depth") + zeroifnull("more_depth")).alias("depth"),
            (col("total") + zeroifnull("more_total")).alias("total"),
        )
        previous_count = pending_count
        paths, pending_count = materialize_with_count(extended, is_pending)
        resolved = resolved.union(paths.filter(~is_pending))
    return resolved, jump_tables


def _expand_paths(leaves: DataFrame, jump_tables: list[DataFrame]) -> DataFrame:
    """Expand each leaf to one row per message on its path, applying the longest jumps first."""
    paths = leaves
    for level, ancestors in reversed(list(enumerate(jump_tables))):
        ancestor_depth = (col("depth") - (1 << level)).alias("depth")
        node_and_ancestor = array(
            struct("message_id", "depth"),
            struct(col("ancestor").alias("message_id"), ancestor_depth),
        )
        paths = paths.join(ancestors, MESSAGE_KEY, "left").select(
            *BRANCH_KEY, "score", inline(node_and_ancestor)
        )
        paths = paths.filter("depth > 0")
    return paths


def _format_turns(turns: DataFrame) -> DataFrame:
    role, body = (coalesce(escape(col(name)), lit("")) for name in ("role", "text"))
    header = concat(lit(ROLE_START), role, lit(ROLE_END))
    turns = turns.withColumns({"header": header, "body": body})

    group_key = [*BRANCH_KEY, "part", "lane"]
    formatted_turn = concat("header", "body", lit(TURN_END))
    path_window = Window.partitionBy(*group_key).orderBy(
        "depth", *map(asc_nulls_last, ["role", "text"])
    )
    running_window = path_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    end = (
        len(OPENING)
        + F.sum(length(formatted_turn)).over(running_window)
        - len(TURN_END)
    ).cast("int")
    span = struct((col("end") - length("body")).alias("start"), "end")
    sorted_turns = sort_array(
        collect_list(struct("end", formatted_turn.alias("marked")))
    )
    loss_span = when(col("role") == TRAINED_ROLE, span)
    return (
        turns.withColumn("end", end)
        .groupBy(*group_key)
        .agg(
            F.max("score").alias("score"),
            concat(lit(OPENING), array_join(sorted_turns["marked"], "")).alias(
                "formatted"
            ),
            sort_array(collect_list(loss_span)).alias("loss_spans"),
        )
        .drop("lane")
    )
