"""Parse raw chat transcripts into turns with a hidden Markov model, and render them with a chat template.

A transcript consists of ``conv_id``, ``line_no`` and ``line`` rows. A line's hidden state is its speaker's
role and its position in the turn. The observations are its speaker marker (if any), length and last character.
The model learns the marker-to-role mapping from labelled lines, so it needs no list of formats, and it uses
turn order to resolve unknown, missing and quoted markers.

Transcripts are decoded in blocks of lines. For a multi-block transcript, per-block transition costs are
computed first to fix the boundary states, so no task has to hold the full text of a long transcript.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortpay.functions.barrier import evaluate_once
from cohortpay.llm import ragged, viterbi
from cohortpay.llm.documents import sanitise_text
from cohortpay.llm.staging import LookupTable, stage

ROLES = ("system", "user", "assistant", "tool")
OPENS, CONTINUES, PAUSES = PLACES = range(3)
COST_SCALE = 1024
PRIOR_PSEUDOCOUNT = 5

# A speaker name in brackets or before a colon, with optional chat log or Markdown formatting.
SPEAKER_NAME_PATTERN = r"\p{L}[\p{L}\p{N}_]{0,19}(?: [\p{L}\p{N}]{1,19})?"
SPEAKER_MARKER_PATTERN = rf"^[ \t]*+(?:\[{SPEAKER_NAME_PATTERN}\]:?|<\|?{SPEAKER_NAME_PATTERN}\|?>:?|(?:#{{1,6}} )?(?:\*\*)?{SPEAKER_NAME_PATTERN}(?::\*\*|\*\*:|:))(?: |\z)"
NO_MARKER, UNKNOWN_MARKER, FIRST_SPEAKER = range(3)
NUM_LENGTH_CLASSES = 12
END_PUNCTUATION = ".?!:"

CHAT_TEMPLATE = ("<|im_start|>%s\n", "<|im_end|>\n")
TURN_FRAGMENT_SCHEMA = "key struct<conv_id: long>, block long, opened long, role string, speaker string, text string"


@dataclass(frozen=True)
class TranscriptModel:
    """HMM with states ``3 * role + position``. ``emissions`` holds one value-by-state cost table per feature."""

    roles: Sequence[str]
    speakers: Sequence[str]
    transitions: np.ndarray
    emissions: Sequence[np.ndarray]

    def _line_costs(self, features: pa.Array) -> np.ndarray:
        values = features.flatten().to_numpy().reshape(-1, len(self.emissions)).T
        return sum(
            costs[value] for costs, value in zip(self.emissions, values, strict=True)
        )

    def cross_blocks(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Compute each block's minimum ``costs`` from every preceding state to every end state."""
        for batch in batches:
            offsets = ragged.lengths_to_offsets(
                pc.list_value_length(batch["features"]).to_numpy()
            )
            costs = viterbi.block_transition_costs(
                self.transitions, self._line_costs(batch["features"].flatten()), offsets
            )
            packed = ragged.to_binary(
                costs.ravel(), self.transitions.size * np.arange(len(batch) + 1)
            )
            yield batch.select(["key", "block"]).append_column("costs", packed)

    def chain_blocks(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Decode boundary states by streaming each transcript's block costs, keeping a few bytes per block."""

        def iter_block_costs(
            rows: Iterable[dict], block_ids: list[int]
        ) -> Iterator[np.ndarray]:
            for row in rows:
                block_ids.append(row["block"])
                yield np.frombuffer(row["costs"], np.int64).reshape(
                    self.transitions.shape
                )

        cost_rows = (row for batch in batches for row in batch.to_pylist())
        for conv_id, rows in groupby(cost_rows, lambda row: row["key"]["conv_id"]):
            end_states = viterbi.decode_block_end_states(
                iter_block_costs(rows, block_ids := [])
            )
            conv_ids = pa.repeat(pa.scalar(conv_id, pa.int64()), len(end_states))
            prev_states = [viterbi.START_STATE, *end_states[:-1]]
            yield pa.record_batch(
                {
                    "conv_id": conv_ids,
                    "block": block_ids,
                    "before": prev_states,
                    "last": end_states,
                }
            )

    def decode_blocks(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield one row per turn in each block. ``opened`` numbers the block's turns; 0 continues an earlier one."""
        for batch in batches:
            lines = batch["lines"].flatten()
            offsets = ragged.lengths_to_offsets(
                pc.list_value_length(batch["lines"]).to_numpy()
            )
            prev_states = batch["before"].to_numpy()
            end_states = batch["last"].to_numpy()
            states = viterbi.decode(
                self.transitions,
                self._line_costs(lines.field("features")),
                offsets,
                prev_states,
                end_states,
            )
            role, position = np.divmod(states, len(PLACES))
            block_idx = ragged.parent_indices(offsets)
            cumulative_turns = ragged.lengths_to_offsets(position == OPENS)
            turn_numbers = cumulative_turns[1:] - cumulative_turns[offsets[block_idx]]
            turn_offsets = ragged.run_offsets(block_idx, turn_numbers)
            turn_starts = turn_offsets[:-1]
            texts = lines.field("line").to_numpy(zero_copy_only=False)
            marker_lengths = np.where(
                position == OPENS, lines.field("marker").to_numpy(), 0
            )
            yield pa.record_batch(
                {
                    "key": batch["key"].take(block_idx[turn_starts]),
                    "block": batch["block"].take(block_idx[turn_starts]),
                    "opened": turn_numbers[turn_starts],
                    "role": pa.array(self.roles).take(role[turn_starts]),
                    "speaker": lines.field("speaker").take(turn_starts),
                    "text": [
                        "\n".join(texts[start:end])[marker_lengths[start] :]
                        for start, end in pairwise(turn_offsets)
                    ],
                }
            )


def split_transcript_lines(transcripts: DataFrame) -> DataFrame:
    """Explode ``conv_id`` and ``text`` rows into one row per line. A null text becomes one empty line."""
    lines = F.posexplode(F.split(sanitise_text(), r"\r?\n"))
    return transcripts.select("conv_id", lines.alias("line_no", "line"))


def fit_transcript_model(
    labelled: DataFrame, roles: Sequence[str] = ROLES, max_speakers: int = 200
) -> TranscriptModel:
    """Fit the HMM from counts over all ``labelled`` lines, which also have a ``role`` and an ``opens`` flag.

    The speaker vocabulary is the top ``max_speakers`` names by conversation count (minimum two). All other
    names are pooled to estimate the unknown marker. Lines with a role outside ``roles`` or a null label are
    ignored. With no labelled lines, a marker opens a turn of the first role.
    """
    valid_lines = labelled.filter(
        F.col("role").isin(*roles) & F.col("opens").isNotNull()
    )
    lines = stage(
        _annotate_lines(valid_lines, "role", "opens").drop("line", "marker"),
        "labelled-lines",
    )
    speaker_counts = (
        lines.filter("speaker != ''")
        .groupBy("speaker")
        .agg(F.count_distinct("key").alias("used"))
    )
    speaker_counts = (
        speaker_counts.filter("used > 1")
        .orderBy(F.desc("used"), "speaker")
        .limit(max_speakers)
    )
    speakers = [row.speaker for row in speaker_counts.collect()]

    is_blank = (F.col("speaker") == "") & (F.col("length") == 0)
    position = F.when(F.col("opens"), OPENS).when(is_blank, PAUSES).otherwise(CONTINUES)
    state = (F.array_position(F.lit(list(roles)), F.col("role")) - 1) * len(
        PLACES
    ) + position
    observation = F.min(
        F.struct(state.alias("state"), _line_features(speakers).alias("features"))
    )
    lines = (
        lines.groupBy("key", "line_no")
        .agg(observation.alias("seen"))
        .select("key", "line_no", "seen.*")
    )
    prev_states = lines.select(
        "key", (F.col("line_no") + 1).alias("line_no"), F.col("state").alias("before")
    )
    steps = lines.join(prev_states, ["key", "line_no"], "left").fillna(
        {"before": viterbi.START_STATE}
    )
    steps = steps.select(
        "state", F.posexplode(F.array_append("features", F.col("before").cast("int")))
    )

    num_states = len(roles) * len(PLACES)
    table_sizes = (
        FIRST_SPEAKER + len(speakers),
        NUM_LENGTH_CLASSES,
        len(END_PUNCTUATION) + 1,
        num_states + 1,
    )
    *emission_counts, transition_counts = counts = [
        np.zeros((size, num_states)) for size in table_sizes
    ]
    for state, table_idx, value, count in (
        steps.groupBy(*steps.columns).count().collect()
    ):
        counts[table_idx][value, state] = count
    return TranscriptModel(
        roles,
        speakers,
        _transition_costs(transition_counts),
        _emission_costs(emission_counts),
    )


def parse_transcripts(
    lines: DataFrame, model: TranscriptModel, block_lines: int = 1024
) -> DataFrame:
    """Parse transcripts into turns: ``conv_id``, ``turn`` (0-based), ``role``, ``speaker`` and ``text``.

    Each turn is stripped of its marker and surrounding whitespace; ``speaker`` is the marker's lowercased
    name, or null. Null lines are treated as empty, null line numbers as 0, and a null ``conv_id`` as its own
    conversation. Lines with the same number are deduplicated if identical, and otherwise ordered by text. A
    transcript of empty lines yields one empty turn. Ties between equally likely parses go to earlier roles.
    """
    line = F.struct(
        "line_no",
        "line",
        "marker",
        "speaker",
        _line_features(model.speakers).alias("features"),
    )
    annotated = _annotate_lines(lines).withColumn(
        "block", F.floor(F.col("line_no") / block_lines)
    )
    blocks = annotated.groupBy("key", "block").agg(
        F.sort_array(F.collect_set(line)).alias("lines")
    )
    blocks = stage(blocks, "line-blocks")
    multi_block_keys = LookupTable.of(
        blocks.groupBy("key").count().filter("count > 1").select("key"),
        "long-transcripts",
    )

    boundary_states = {
        "before": F.lit(viterbi.START_STATE),
        "last": F.lit(viterbi.UNCONSTRAINED_STATE),
    }
    single_blocks = multi_block_keys.join_to(
        blocks, ["key"], "block", "left_anti"
    ).withColumns(boundary_states)
    turns = single_blocks.mapInArrow(model.decode_blocks, TURN_FRAGMENT_SCHEMA).drop(
        "block"
    )
    if multi_block_keys.count:
        turns = turns.unionByName(
            _parse_across_blocks(
                multi_block_keys.join_to(blocks, ["key"], "block"), model
            )
        )
    text = F.btrim("text", F.lit(" \t\r\n")).alias("text")
    speaker = F.nullif("speaker", F.lit("")).alias("speaker")
    return turns.select(
        "key.conv_id", (F.col("opened") - 1).alias("turn"), "role", speaker, text
    )


def render_turns(
    turns: DataFrame,
    template: tuple[str, str] = CHAT_TEMPLATE,
    trained_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Add each turn's ``rendered`` training text; concatenating the turns in order gives the conversation.

    ``template`` is the turn's prefix, with ``%s`` for the role, and its suffix. Control tokens in the text
    are escaped with a space after the ``<`` so they cannot end the turn. For trained roles, the loss applies
    from ``loss_start`` to ``loss_end``, in code points; for other roles that span is empty.
    A null role is rendered as ``unknown``. Existing columns with the same names are overwritten.
    """
    prefix = F.format_string(template[0], F.coalesce("role", F.lit("unknown")))
    rendered = F.concat(
        prefix,
        F.replace(sanitise_text(), F.lit("<|"), F.lit("< |")),
        F.lit(template[1]),
    )
    loss_end = F.length(
        F.when(F.col("role").isin(*trained_roles), rendered).otherwise(prefix)
    )
    return turns.withColumns(
        {"rendered": rendered, "loss_start": F.length(prefix), "loss_end": loss_end}
    )


def _parse_across_blocks(blocks: DataFrame, model: TranscriptModel) -> DataFrame:
    features = blocks.select("key", "block", F.col("lines.features").alias("features"))
    block_costs = features.mapInArrow(
        model.cross_blocks, "key struct<conv_id: long>, block long, costs binary"
    )
    sorted_costs = block_costs.repartition("key").sortWithinPartitions("key", "block")
    boundary_states = sorted_costs.mapInArrow(
        model.chain_blocks, "conv_id long, block long, before long, last long"
    )
    boundary_states = boundary_states.select(
        F.struct("conv_id").alias("key"), "block", "before", "last"
    )
    fragments = stage(
        blocks.join(boundary_states, ["key", "block"]).mapInArrow(
            model.decode_blocks, TURN_FRAGMENT_SCHEMA
        ),
        "turn-pieces",
    )

    turn_counts = fragments.groupBy("key", "block").agg(F.max("opened").alias("here"))
    turn_offset = F.sum("here").over(
        Window.partitionBy("key").orderBy("block")
    ) - F.col("here")
    fragments = fragments.join(
        turn_counts.select("key", "block", turn_offset.alias("earlier")),
        ["key", "block"],
    )
    return fragments.groupBy(
        "key", (F.col("opened") + F.col("earlier")).alias("opened")
    ).agg(
        F.min_by("role", "block").alias("role"),
        F.min_by("speaker", "block").alias("speaker"),
        F.array_join(
            F.sort_array(F.collect_list(F.struct("block", "text")))["text"], "\n"
        ).alias("text"),
    )


def _annotate_lines(lines: DataFrame, *extra_cols: str) -> DataFrame:
    """Add each line's ``marker`` length, its ``speaker``, and the length and ending classes of its body."""
    with_marker = lines.select(
        F.struct(F.col("conv_id").cast("long").alias("conv_id")).alias("key"),
        F.coalesce(F.col("line_no").cast("long"), F.lit(0)).alias("line_no"),
        sanitise_text("line"),
        evaluate_once(
            F.regexp_extract(sanitise_text("line"), SPEAKER_MARKER_PATTERN, 0)
        ).alias("marker"),
        *extra_cols,
    )
    body = F.btrim(F.substr("line", F.length("marker") + 1), F.lit(" \t\r"))
    length_class = F.least(
        F.ceil(F.log2(F.length(body) + 1)), F.lit(NUM_LENGTH_CLASSES - 1)
    )
    return with_marker.withColumns(
        {
            "speaker": F.lower(F.regexp_extract("marker", SPEAKER_NAME_PATTERN, 0)),
            "length": length_class,
            "ending": F.array_position(
                F.lit(list(END_PUNCTUATION)), F.right(body, F.lit(1))
            ),
            "marker": F.length("marker"),
        }
    )


def _line_features(speakers: Sequence[str]) -> Column:
    speaker_position = F.array_position(
        F.lit(list(speakers)).cast("array<string>"), F.col("speaker")
    )
    marker = F.when(F.col("speaker") == "", NO_MARKER).otherwise(
        UNKNOWN_MARKER + speaker_position
    )
    return F.array(marker, "length", "ending").cast("array<int>")


def _transition_costs(counts: np.ndarray) -> np.ndarray:
    """Convert counts to transition costs. A turn can open after any line, but only continue in the same role."""
    role, position = np.divmod(np.arange(counts.shape[1]), len(PLACES))
    is_allowed = (position == OPENS) | (
        role == np.append(role, viterbi.START_STATE)[:, None]
    )
    return _weights_to_costs((counts + 0.5) * is_allowed, axis=1)


def _emission_costs(counts: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Convert counts to emission costs. Pseudocounts encode the prior that markers open turns and pauses are empty."""
    markers, lengths, endings = (table + 1 / len(table) for table in counts)
    position = np.arange(markers.shape[1]) % len(PLACES)
    markers[UNKNOWN_MARKER, position == OPENS] += PRIOR_PSEUDOCOUNT
    markers[NO_MARKER, position != OPENS] += PRIOR_PSEUDOCOUNT
    lengths[0, position == PAUSES] += PRIOR_PSEUDOCOUNT
    return [_weights_to_costs(table, axis=0) for table in (markers, lengths, endings)]


def _weights_to_costs(weights: np.ndarray, axis: int) -> np.ndarray:
    probabilities = weights / weights.sum(axis=axis, keepdims=True)
    return np.rint(
        -COST_SCALE * np.log(np.maximum(probabilities, np.finfo(np.float64).tiny))
    ).astype(np.int64)
