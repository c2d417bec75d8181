"""Format chat logs as training text, dropping conversations that are a prefix of a longer one.

Services often log the whole conversation again after every exchange. Each turn gets a rolling prefix hash, and
a conversation is dropped if its full hash is a proper prefix hash of another. The comparison uses only digests,
not the texts. Throughout the pipeline, long conversations are split into parts with a bounded number of turns.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.documents import clean_text
from skyledger.llm.spans import SPANS_SCHEMA, prefix_sums
from skyledger.operators.ordering import add_row_number
from skyledger.operators.skew import skew_aware_join
from skyledger.scratch import materialize

TURNS_PER_PART = 1024
UNKNOWN_ROLE = "unknown"
ROLE_ORDER = ("system", "user", "assistant")

# The rolling hash has two independent 64-bit lanes, each computed from one half of a turn's digest.
_HASH_LANES = {"high": 1, "low": 9}
_PART_KEY = ["conv_id", "part"]


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``opening``, role, newline, text, ``closing``, newline. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    trained_roles: tuple[str, ...] = ("assistant",)

    def defused(self, text: Column) -> Column:
        """Escape template markers by inserting a space into each, so that the text cannot inject a turn."""
        for marker in filter(None, (self.opening, self.closing)):
            text = F.replace(text, F.lit(marker), F.lit(f"{marker[0]} {marker[1:]}"))
        return text


def format_conversations(
    log_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Render the maximal conversations in ``log_df``, which has ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``part`` (zero-based, one per ``part_turns`` turns), the part's ``n_turns``, the
    conversation's ``n_copies``, ``text`` and the ``trained_spans`` on which to compute the loss.

    Conversations are deduplicated by roles and texts, ignoring turn numbers, and the smallest id is kept.
    Duplicate rows count once. Null turn numbers sort last, and ties are broken by ``ROLE_ORDER``, then by digest.
    A null text is treated as empty and a null role as ``UNKNOWN_ROLE``. Rows with a null ``conv_id`` are dropped.
    Texts are never truncated, and empty input produces empty output.
    """
    turns_df = _assign_parts(_extract_turns(log_df), part_turns)
    hashed_df = materialize(_compute_prefix_hashes(turns_df, part_turns))
    parts_df = hashed_df.where("ends_part").select(_PART_KEY)
    maximal_df = skew_aware_join(
        parts_df,
        materialize(_find_maximal_conversations(hashed_df)),
        ["conv_id"],
        spread_by="part",
    )
    grouped_df = turns_df.groupBy(_PART_KEY).agg(F.collect_set("said").alias("turns"))
    return _render(grouped_df.join(maximal_df.hint("merge"), _PART_KEY), template)


def _extract_turns(log_df: DataFrame) -> DataFrame:
    """Select each turn's ``conv_id`` and a ``said`` struct of its turn number, role and text."""
    message = F.struct(
        F.col("turn").cast("long").alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit(UNKNOWN_ROLE)).alias("role"),
        clean_text(F.col("text")).alias("text"),
    )
    return log_df.where(F.col("conv_id").isNotNull()).select(
        "conv_id", message.alias("said")
    )


def _turn_sort_key(message: Column) -> Column:
    """Build a sort key that orders turns within a conversation and is equal for duplicate rows."""
    role_rank = F.array_position(F.lit(list(ROLE_ORDER)), message["role"])
    return F.struct(
        message["turn"].isNull().alias("unnumbered"),
        message["turn"].alias("turn"),
        F.when(role_rank > 0, role_rank).otherwise(len(ROLE_ORDER) + 1).alias("rank"),
        F.unhex(
            F.md5(
                F.concat_ws(
                    ":", F.length(message["role"]), message["role"], message["text"]
                )
            )
        ).alias("digest"),
    )


def _assign_parts(turns_df: DataFrame, part_turns: int) -> DataFrame:
    """Add each turn's ``part`` number and a ``last_part`` flag. Only long conversations need to be sorted."""
    long_ids_df = materialize(
        turns_df.groupBy("conv_id")
        .count()
        .where(F.col("count") > part_turns)
        .drop("count")
    )
    single_part_cols = {"part": F.lit(0).cast("long"), "last_part": F.lit(True)}
    short_df = skew_aware_join(
        turns_df, long_ids_df, ["conv_id"], spread_by="said", how="left_anti"
    ).withColumns(single_part_cols)
    long_df = skew_aware_join(
        turns_df, long_ids_df, ["conv_id"], spread_by="said", how="left_semi"
    )
    long_df = long_df.withColumn("slot", _turn_sort_key(F.col("said"))).dropDuplicates(
        ["conv_id", "slot"]
    )
    numbered_df = add_row_number(
        materialize(long_df.drop("said")), ["slot"], within=["conv_id"]
    )
    assigned_df = materialize(
        numbered_df.withColumn("part", F.floor((F.col("position") - 1) / part_turns))
    )
    last_parts_df = materialize(
        assigned_df.groupBy("conv_id").agg(F.max("part").alias("last"))
    )
    assigned_df = skew_aware_join(
        assigned_df, last_parts_df, ["conv_id"], spread_by="position"
    )
    assigned_df = assigned_df.select(
        "conv_id", "slot", "part", (F.col("part") == F.col("last")).alias("last_part")
    )
    return short_df.unionByName(
        long_df.join(assigned_df.hint("merge"), ["conv_id", "slot"]).drop("slot")
    )


def _compute_prefix_hashes(turns_df: DataFrame, part_turns: int) -> DataFrame:
    """Compute each distinct turn's prefix ``length`` within the conversation and prefix hash within its part.

    A prefix hash is the XOR of its turns' hashes, each of which includes the position. All steps share one shuffle.
    """
    keys_df = (
        turns_df.select(
            *_PART_KEY, "last_part", _turn_sort_key(F.col("said")).alias("slot")
        )
        .repartition(*_PART_KEY)
        .distinct()
    )
    part_window = Window.partitionBy(*_PART_KEY).orderBy("slot")
    numbered_df = keys_df.withColumn(
        "length", F.col("part") * part_turns + F.row_number().over(part_window)
    )
    hash_cols = (
        F.bit_xor(F.xxhash64("length", F.substring("slot.digest", start, 8)))
        .over(part_window)
        .alias(lane)
        for lane, start in _HASH_LANES.items()
    )
    ends_part = F.lead("length").over(part_window).isNull()
    return numbered_df.select(
        *_PART_KEY, "last_part", ends_part.alias("ends_part"), "length", *hash_cols
    )


def _find_maximal_conversations(hashed_df: DataFrame) -> DataFrame:
    """Return ``conv_id`` and ``n_copies`` for each distinct conversation that is not a prefix of a longer one."""
    cumulative_window = Window.partitionBy("conv_id").orderBy("part")
    carry_df = hashed_df.where(F.col("ends_part") & ~F.col("last_part")).select(
        *_PART_KEY,
        *(
            F.bit_xor(lane).over(cumulative_window).alias(f"{lane}_carried")
            for lane in _HASH_LANES
        ),
    )
    later_parts_df = (
        hashed_df.where(F.col("part") > 0)
        .join(carry_df.withColumn("part", F.col("part") + 1), _PART_KEY)
        .withColumns(
            {
                lane: F.col(lane).bitwiseXOR(F.col(f"{lane}_carried"))
                for lane in _HASH_LANES
            }
        )
    )
    prefixes_df = hashed_df.where(F.col("part") == 0).unionByName(
        later_parts_df.select(hashed_df.columns)
    )
    is_last_turn = F.col("ends_part") & F.col("last_part")
    prefix_key = ["length", *_HASH_LANES]
    duplicate_groups = prefixes_df.where(is_last_turn).groupBy(prefix_key)
    deduplicated_df = duplicate_groups.agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies")
    )
    proper_prefixes_df = prefixes_df.where(~is_last_turn).select(prefix_key).distinct()
    return deduplicated_df.join(proper_prefixes_df, prefix_key, "left_anti").select(
        "conv_id", "n_copies"
    )


def _render(parts_df: DataFrame, template: ChatTemplate) -> DataFrame:
    def render_turn(turn: Column) -> Column:
        body = F.concat(template.defused(turn["text"]), F.lit(template.closing))
        rendered = F.concat(
            F.lit(template.opening),
            template.defused(turn["role"]),
            F.lit("\n"),
            body,
            F.lit("\n"),
        )
        return F.struct(
            turn["role"].alias("role"),
            F.length(body).alias("body_length"),
            rendered.alias("rendered"),
        )

    end_offsets = prefix_sums(
        F.transform("turns", lambda turn: F.length(turn["rendered"]))
    )
    body_spans = F.zip_with(
        "turns",
        end_offsets,
        lambda turn, end: F.struct(
            turn["role"], end - 1 - turn["body_length"], end - 1
        ),
    )
    sorted_turns = F.sort_array(
        F.transform(
            "turns", lambda turn: F.struct(_turn_sort_key(turn), turn.alias("said"))
        )
    )["said"]
    return parts_df.withColumn("turns", F.transform(sorted_turns, render_turn)).select(
        "conv_id",
        "part",
        F.size("turns").cast("long").alias("n_turns"),
        "n_copies",
        F.array_join("turns.rendered", "").alias("text"),
        F.filter(
            body_spans.cast(SPANS_SCHEMA),
            lambda span: span["kind"].isin(*template.trained_roles),
        ).alias("trained_spans"),
    )
