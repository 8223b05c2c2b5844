"""Convert chat logs to training text: replay events into final messages, then render them with a loss mask.

Each event has ``conv_id``, ``seq`` (its order in the conversation, of any sortable type), ``turn`` (its message's
position), ``message_id``, ``kind``, ``role`` and ``text``.

==============  ==================================================================================
``message``     starts a message
``delta``       appends streamed text to it
``edit``        replaces its text
``regenerate``  restarts it and discards anything previously written at this or a later turn
``delete``      removes it
==============  ==================================================================================

The log is partitioned by conversation, and long conversations also by ``part``, a range of consecutive turns. A task
therefore holds one part at a time, and concatenating the parts in order gives the full conversation. A skewed part
(for example, one where many messages share a turn) is split across tasks and produces several ``piece`` rows.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    get,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    sort_array,
    struct,
    when,
)

from tillhouse.llm.columns import sanitize_text
from tillhouse.operators.relational import join_aggregate
from tillhouse.sources.folders import materialize

EVENT_KINDS = ("message", "delta", "edit", "regenerate", "delete")
TURNS_PER_PART = 256
MAX_EVENTS = 32_768

_MESSAGE_COLUMNS = ("page", "part_ct", "turn", "role", "text")


@dataclass(frozen=True)
class ChatTemplate:
    """A template that formats each turn as ``opening``, role, ``role_end``, text and ``closing``.

    These markers and the ``reserved`` strings are *control strings*. Within a role or text, each is escaped with a
    backslash after its first character, and backslashes are doubled, so content cannot be mistaken for a marker.
    """

    opening: str = "<|"
    role_end: str = "|>\n"
    closing: str = "</s>\n"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "a control string needs two visible characters at least, and no backslash"
            )
        for marker in (self.role_end, self.closing):
            if any(
                marker.startswith(marker[offset:]) for offset in range(1, len(marker))
            ):
                raise ValueError(
                    f"{marker!r} ends as it begins, so the end of a text could be taken for it"
                )

    @property
    def controls(self) -> list[str]:
        return [
            control.strip()
            for control in (self.opening, self.role_end, self.closing, *self.reserved)
        ]

    def escape(self, text: Column) -> Column:
        control_pattern = "|".join(rf"\Q{control}\E" for control in self.controls)
        return regexp_replace(text, rf"\\|(?={control_pattern}).", r"$0\\")

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"(?s)\\(.)", r"\1", text)

    def parse(self, rendered: str) -> Iterator[tuple[str, str]]:
        """Parse rendered text and yield the exact original ``(role, text)`` of each turn."""
        turn_pattern = "(.*?)".join(
            map(re.escape, (self.opening, self.role_end, self.closing))
        )
        for role, text in re.findall(turn_pattern, rendered, re.DOTALL):
            yield self.unescape(role), self.unescape(text)


def turns_to_events(turns_df: DataFrame) -> DataFrame:
    """Convert completed turns (``conv_id``, ``turn``, ``role``, ``text``) to one ``message`` event per row."""
    return turns_df.select(
        "conv_id",
        col("turn").alias("seq"),
        "turn",
        monotonically_increasing_id().alias("message_id"),
        lit("message").alias("kind"),
        "role",
        "text",
    )


def replay_events(
    events_df: DataFrame,
    turns_per_part: int = TURNS_PER_PART,
    max_events: int = MAX_EVENTS,
) -> DataFrame:
    """Replay an event log and return its final messages: ``page`` (conversation and part), turn, role and text.

    ``part_ct`` is the number of parts in which the conversation has events. ``piece`` is null unless the part has
    more than ``max_events`` events, in which case it increases in message order but is not consecutive.

    Duplicate events and unknown event kinds are dropped. Null texts and roles become empty strings, a null turn or
    ``seq`` sorts first, and null ids are treated as ordinary keys. Deltas sort last among events with the same
    ``seq``. Deltas still produce a message if its start event is missing.
    """
    partition_key = struct(
        "conv_id", call_function("div", col("turn"), lit(turns_per_part)).alias("part")
    )
    event = struct(
        "seq", (col("kind") == "delta").alias("appends"), "kind", "role", "text"
    )
    valid_df = events_df.filter(col("kind").isin(*EVENT_KINDS))
    log_df = valid_df.select(
        partition_key.alias("page"), "turn", "message_id", event.alias("event")
    )

    parts_df = materialize(_find_skewed_or_split_parts(log_df, max_events))
    skewed_keys_df = parts_df.filter("is_crowded").select("page")
    if skewed_keys_df.isEmpty():
        return _replay_by_part(log_df, parts_df)
    skewed_messages_df = _replay_by_message(
        log_df.join(skewed_keys_df, "page", "left_semi"), parts_df, turns_per_part
    )
    return _replay_by_part(
        log_df.join(skewed_keys_df, "page", "left_anti"), parts_df
    ).union(skewed_messages_df)


def _replay_by_part(log_df: DataFrame, parts_df: DataFrame) -> DataFrame:
    """Replay each part in a single task, preserving the partitioning for rendering."""
    latest_regen = F.max("regenerated").over(Window.partitionBy("page").orderBy("turn"))
    active_df = _filter_active_messages(
        _aggregate_messages(log_df.repartition("page")).withColumn(
            "so_far", latest_regen
        ),
        parts_df,
    )
    return active_df.select(*_MESSAGE_COLUMNS, lit(None).cast("long").alias("piece"))


def _replay_by_message(
    log_df: DataFrame, parts_df: DataFrame, messages_per_piece: int
) -> DataFrame:
    """Replay messages independently, then sort and split them into pieces. Materialize to keep piece ids stable."""
    messages_df = materialize(_aggregate_messages(log_df))
    turns_df = messages_df.groupBy("page", "turn").agg(
        F.max("regenerated").alias("so_far")
    )
    turns_df = turns_df.withColumn(
        "so_far", F.max("so_far").over(Window.partitionBy("page").orderBy("turn"))
    )
    sort_cols = "page", "turn", "role", "text", "message_id"
    active_df = _filter_active_messages(
        join_aggregate(messages_df, turns_df, ["page", "turn"]), parts_df
    )
    sorted_df = active_df.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    piece_id = call_function(
        "div", monotonically_increasing_id(), lit(messages_per_piece)
    )
    return materialize(sorted_df.select(*_MESSAGE_COLUMNS, piece_id.alias("piece")))


def _aggregate_messages(log_df: DataFrame) -> DataFrame:
    """Reduce each message's events to its final state, with the ``seq`` it was last ``begun`` and ``regenerated`` at."""
    history_df = log_df.groupBy("page", "turn", "message_id").agg(
        sort_array(collect_set("event")).alias("history")
    )
    history, state = col("history"), col("state")
    start_event = get(history, state.beginning)
    return history_df.withColumn("state", _fold(history)).select(
        "page",
        "turn",
        "message_id",
        sanitize_text(state.role).alias("role"),
        sanitize_text(
            array_join(F.slice(history.text, state.beginning + 1, state.seen), "")
        ).alias("text"),
        (start_event.kind == "delete").alias("deleted"),
        start_event.seq.alias("begun"),
        get(history, state.regeneration).seq.alias("regenerated"),
    )


def _filter_active_messages(messages_df: DataFrame, parts_df: DataFrame) -> DataFrame:
    """Drop messages that were deleted, or superseded by a regeneration in their part (``so_far``) or an earlier one."""
    is_superseded = (col("begun") < greatest("so_far", "earlier")).eqNullSafe(True)
    return (
        messages_df.join(parts_df, "page", "left")
        .fillna({"part_ct": 1})
        .filter(~col("deleted") & ~is_superseded)
    )


def _fold(history: Column) -> Column:
    """Replay one message's sorted events. The accumulator stores event indices to avoid copying text at each step."""

    def build_state(
        num_events: Column, start_idx: Column, regen_idx: Column, role: Column
    ) -> Column:
        index_fields = (
            num_events.alias("seen"),
            start_idx.alias("beginning"),
            regen_idx.alias("regeneration"),
        )
        return struct(*index_fields, role.alias("role"))

    def apply_event(acc: Column, event: Column) -> Column:
        return build_state(
            acc.seen + 1,
            when(event.appends, acc.beginning).otherwise(acc.seen),
            when(event.kind == "regenerate", acc.seen).otherwise(acc.regeneration),
            coalesce(event.role, acc.role),
        )

    return aggregate(
        history, build_state(lit(0), lit(0), lit(-1), lit("")), apply_event
    )


def _find_skewed_or_split_parts(log_df: DataFrame, max_events: int) -> DataFrame:
    """Return the parts that are skewed (``is_crowded``) or belong to a multi-part conversation.

    Each row includes the conversation's part count and the ``seq`` of the latest regeneration in an ``earlier`` part.
    """
    regen_seq = when(col("event.kind") == "regenerate", col("event.seq"))
    conv_window = Window.partitionBy("conv_id")
    preceding_window = conv_window.orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    is_skewed = (count("*") > max_events).alias("is_crowded")
    parts_df = (
        log_df.groupBy("page")
        .agg(F.max(regen_seq).alias("latest"), is_skewed)
        .select("*", "page.*")
    )
    stats = count("*").over(conv_window).alias("part_ct"), F.max("latest").over(
        preceding_window
    ).alias("earlier")
    return parts_df.select("page", "is_crowded", *stats).filter(
        "part_ct > 1 OR is_crowded"
    )


def render(
    messages_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render one row per part or piece: ``conv_id``, ``part``, ``piece``, ``part_ct``, ``text`` and ``loss_spans``.

    Each span (``start``, ``stop``) holds code point offsets into the row's text and covers a trained role's message,
    excluding markers. Messages that share a turn are ordered by role and text.
    """
    header = concat(
        lit(template.opening), template.escape(col("role")), lit(template.role_end)
    )
    turns_df = messages_df.withColumns(
        {"header": header, "body": template.escape(col("text"))}
    )
    turn_window = Window.partitionBy("page", "piece").orderBy("turn", "role", "text")
    turn_length = length("header") + length("body") + len(template.closing)
    cumulative_length = F.sum(turn_length).over(
        turn_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    turns_df = turns_df.withColumn("stop", cumulative_length - len(template.closing))

    turn = struct("stop", concat("header", "body", lit(template.closing)).alias("text"))
    span = struct((col("stop") - length("body")).alias("start"), "stop")
    parts_df = turns_df.groupBy("page", "piece", "part_ct").agg(
        array_join(sort_array(collect_list(turn)).text, "").alias("text"),
        sort_array(
            collect_list(when(col("role").isin(*template.trained_roles), span))
        ).alias("loss_spans"),
    )
    return parts_df.select("page.*", "piece", "part_ct", "text", "loss_spans")


def format_chats(
    events_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
    max_events: int = MAX_EVENTS,
) -> DataFrame:
    """Replay an event log and render it. Columns outside the event schema are ignored.

    The text is shuffled only once, unless a part has more than ``max_events`` events.
    """
    return render(replay_events(events_df, turns_per_part, max_events), template)
