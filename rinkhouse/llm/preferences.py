"""Format chosen and rejected conversations for preference training using only built-in functions.

The common prefix of the two conversations is rendered once as the prompt. The remaining turns of
each form its completion, with a loss mask over the characters written by the assistant.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    floor,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from rinkhouse.functions.binding import let
from rinkhouse.llm.columns import make_struct, text_or_empty, with_struct_fields
from rinkhouse.operators.joins import join_lookup
from rinkhouse.sources.folders import materialize

SIDES = ("chosen", "rejected")
TURNS_PER_PART = 1024
UNKNOWN_ROLE = "unknown"

_MASK_SCHEMA = "array<struct<start: long, end: long>>"


@dataclass(frozen=True)
class ChatTemplate:
    """Template for rendering conversation turns. Defaults to ChatML.

    The loss mask covers the text and the ``end_of_turn`` marker of turns in ``trained_role``.
    """

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end_of_turn: str = "<|im_end|>"
    between_turns: str = "\n"
    trained_role: str = "assistant"

    def render(self, turns: Column) -> Column:
        """Render an array of turns as a single string."""
        return array_join(transform(turns, self._spelled), "")

    def mask(self, turns: Column) -> Column:
        """Return the loss mask of the rendered turns as 0-based, end-exclusive code point spans."""

        def accumulate_spans(acc: Column, turn: Column) -> Column:
            start = acc["length"] + F.length(self._header(turn))
            end = start + F.length(turn["text"]) + len(self.end_of_turn)
            appended = array_append(acc["spans"], make_struct(start=start, end=end))
            spans = when(turn["role"] == self.trained_role, appended).otherwise(
                acc["spans"]
            )
            return make_struct(length=end + len(self.between_turns), spans=spans)

        initial = make_struct(
            length=lit(0).cast("long"), spans=array().cast(_MASK_SCHEMA)
        )
        return aggregate(turns, initial, accumulate_spans)["spans"]

    def _header(self, turn: Column) -> Column:
        return concat(lit(self.before_role), turn["role"], lit(self.after_role))

    def _spelled(self, turn: Column) -> Column:
        suffix = lit(self.end_of_turn + self.between_turns)
        return concat(self._header(turn), turn["text"], suffix)


def format_pairs(
    pairs: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    has_diverged: Column | None = None,
) -> DataFrame:
    """Format rows whose ``chosen`` and ``rejected`` are arrays of ``role, text``, with no shuffle.

    Adds ``prompt`` and ``n_prompt_turns``; ``chosen_completion`` and ``chosen_mask``, and the same
    for the rejected side; and ``usable``, which is true if both masks are non-empty. Concatenating
    the prompt and a completion gives exactly that side's rendered conversation. Rows where
    ``has_diverged`` is true continue conversations that diverged earlier and get an empty prompt.

    A null conversation is treated as having no turns, a null role as `UNKNOWN_ROLE` and a null text
    as empty. Identical conversations go entirely into the prompt. Texts are not escaped, but
    template markers inside them do not affect mask offsets.
    """

    def fill_nulls(side: str) -> Column:
        turns = transform(side, lambda turn: _make_turn(turn["role"], turn["text"]))
        return coalesce(turns, array())

    def build_fields(pair: Column, prefix_length: Column) -> Column:
        fields = {
            "prompt": template.render(F.slice(pair["chosen"], 1, prefix_length)),
            "n_prompt_turns": prefix_length.cast("long"),
        }
        for side in SIDES:
            completion_turns = F.slice(pair[side], prefix_length + 1, size(pair[side]))
            fields[f"{side}_completion"] = template.render(completion_turns)
            fields[f"{side}_mask"] = template.mask(completion_turns)
        return make_struct(**fields)

    def split_pair(pair: Column) -> Column:
        matches = zip_with(
            pair["chosen"], pair["rejected"], lambda a, b: a.eqNullSafe(b)
        )
        prefix_length = (array_position(array_append(matches, False), False) - 1).cast(
            "int"
        )
        if has_diverged is not None:
            prefix_length = when(has_diverged, 0).otherwise(prefix_length)
        return let(prefix_length, lambda length: build_fields(pair, length))

    result = with_struct_fields(
        pairs,
        let(make_struct(**{side: fill_nulls(side) for side in SIDES}), split_pair),
    )
    return result.withColumn(
        "usable", (size("chosen_mask") > 0) & (size("rejected_mask") > 0)
    )


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Pair two tables of ``conv_id, turn, role, text`` by id and apply `format_pairs`.

    To keep a task from collecting an unbounded conversation, the output has one row per ``conv_id``
    and ``part``, where a part spans ``turns_per_part`` turn numbers. Only very long conversations
    go beyond part 0; concatenate their parts in order to get the full prompt and completions.

    Turns are ordered by number, with ties broken by role and text. A null turn number is treated as
    0, duplicate rows are dropped, and null is a valid id. An id missing from one table has no turns
    on that side.
    """
    turns = _numbered(chosen, "chosen").union(_numbered(rejected, "rejected"))
    turns = turns.withColumn("part", floor(col("entry.number") / turns_per_part))
    parts = _collect_turns(turns)
    divergent_parts = materialize(_find_divergent_parts(turns), "forks")
    joined = join_lookup(
        parts, divergent_parts.drop("count"), "key", "left", key_counts=divergent_parts
    )
    pairs = joined.select("key.conv_id", "part", "fork", *SIDES)
    return format_pairs(pairs, template, col("part") > col("fork")).drop("fork", *SIDES)


def _make_turn(role: Column, text: Column) -> Column:
    return make_struct(role=coalesce(role, lit(UNKNOWN_ROLE)), text=text_or_empty(text))


def _numbered(turns: DataFrame, side: str) -> DataFrame:
    entry = make_struct(
        number=zeroifnull("turn"), turn=_make_turn(col("role"), col("text"))
    )
    return turns.select(struct("conv_id"), lit(side), entry).toDF(
        "key", "side", "entry"
    )


def _collect_turns(turns: DataFrame) -> DataFrame:
    def collect_sorted(side: str) -> Column:
        entries = collect_set(when(col("side") == side, col("entry")))
        return sort_array(entries)["turn"].alias(side)

    return turns.groupBy("key", "part").agg(*map(collect_sorted, SIDES))


def _find_divergent_parts(turns: DataFrame) -> DataFrame:
    """Find the first part where chosen and rejected differ in each multi-part conversation."""
    multipart_keys = (
        turns.groupBy("key")
        .agg(
            count("*").alias("count"),
            (F.min("part") < F.max("part")).alias("has_parts"),
        )
        .filter("has_parts")
    )
    multipart_keys = materialize(multipart_keys, "long-conversations")
    multipart_turns = join_lookup(
        turns,
        multipart_keys.select("key"),
        "key",
        "left_semi",
        key_counts=multipart_keys,
    )
    divergent_part = when(col("chosen") != col("rejected"), col("part"))
    by_conversation = _collect_turns(multipart_turns).groupBy("key")
    return by_conversation.agg(
        F.min(divergent_part).alias("fork"), count("*").alias("count")
    )
