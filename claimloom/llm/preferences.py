"""Format preference pairs for training by splitting two conversations into a shared prompt and two completions."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, concat, expr, lit, octet_length, transform
from pyspark.sql.types import StructType

from claimloom.functions.aggregates import named_exprs
from claimloom.functions.text import quoted
from claimloom.llm.arrays import lengths_to_bounds, to_list_column, concat_ranges
from claimloom.llm.frames import rebatch_by_size
from claimloom.llm.tokens import Encoder, get_encoder, broadcast_tokenizer
from claimloom.operators.lookup import lookup_join, make_lookup

_SECTIONS = ("prompt", "chosen", "rejected")
_BATCH_BYTES = 2 * 2**20


class ChatTemplate(NamedTuple):
    """Turn format: ``opening``, the role, a newline, the text and ``closing``. Loss is computed on ``trained_role``.

    The two special tokens use the first two ids beyond the tokenizer's vocabulary, so input text cannot spoof them.
    """

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>\n"
    trained_role: str = "assistant"


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    tokenizer: str | None = None,
    turns_per_part: int = 1024,
    key: str = "conv_id",
) -> DataFrame:
    """Render and tokenize conversation pairs, given ``(key, turn, role, text)`` rows for both sides.

    The prompt is all turns before the first ``turn`` number that differs between the sides or is missing from one.
    Identical conversations therefore have empty completions, and an unmatched conversation has an empty prompt. Null
    roles and texts become empty strings, null turns become -1, and rows with null keys are dropped. Identical rows are
    deduplicated; distinct rows with the same turn number are ordered by role and text. Other columns are dropped.

    Returns one row per ``key`` and ``part``, which is the turn number divided by ``turns_per_part``. A typical
    conversation has only part 0. A very long one is split so that no task has to hold all of it; concatenate its parts
    in order to reconstruct each column. ``prompt``, ``chosen`` and ``rejected`` hold the rendered texts, each with
    ``_turns``, ``_ids`` and ``_mask`` columns. The loss mask is 1 on the text and closing token of the trained role's
    turns, and 0 throughout the prompt.
    """
    tokenizer_bc = broadcast_tokenizer(chosen.sparkSession, tokenizer)
    side_aggs = {
        side: f"sort_array(collect_set(said) FILTER (WHERE side = '{side}'))"
        for side in _SECTIONS[1:]
    }
    turns_df = (
        _turns(chosen, key, "chosen")
        .union(_turns(rejected, key, "rejected"))
        .groupBy("pair", "turn")
        .agg(*named_exprs(**side_aggs))
    )
    divergence_df = (
        turns_df.filter("chosen <> rejected")
        .groupBy("pair")
        .agg(*named_exprs(fork="min(turn)"))
    )

    def build_collect_sql(side: str, condition: str) -> str:
        return f"flatten(sort_array(collect_list(struct(turn, {side} AS said)) FILTER (WHERE {condition})).said)"

    completion_aggs = {
        f"{side}_said": build_collect_sql(side, "turn >= fork") for side in side_aggs
    }
    parts_df = (
        lookup_join(turns_df, make_lookup(divergence_df, ["pair"]), "left")
        .groupBy("pair", expr(f"turn DIV {turns_per_part:d} AS part"))
        .agg(
            *named_exprs(
                prompt_said=build_collect_sql("chosen", "fork IS NULL OR turn < fork"),
                **completion_aggs,
            )
        )
        .withColumns(
            {
                section: _render_turns(f"{section}_said", template)
                for section in _SECTIONS
            }
        )
        .withColumn("size", sum(octet_length(section) for section in _SECTIONS))
    )
    passthrough_columns = ["pair", "part", *_SECTIONS]
    encoded_ddl = ", ".join(
        f"{name}_turns int, {name}_ids array<int>, {name}_mask array<tinyint>"
        for name in _SECTIONS
    )
    schema = StructType(
        [*parts_df.select(passthrough_columns).schema, *StructType.fromDDL(encoded_ddl)]
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "size", _BATCH_BYTES):
            columns = batch.select(passthrough_columns).columns
            for section in _SECTIONS:
                trained_roles = [] if section == "prompt" else [template.trained_role]
                columns += _encode_turns(
                    batch[f"{section}_said"], get_encoder(tokenizer_bc), trained_roles
                )
            yield pa.record_batch(columns, schema.names)

    return parts_df.mapInArrow(encode_batches, schema).withColumnRenamed("pair", key)


def _turns(df: DataFrame, key: str, side: str) -> DataFrame:
    return df.selectExpr(
        f"{quoted(key)} AS pair",
        "coalesce(bigint(turn), -1) AS turn",
        "struct(coalesce(role, '') AS role, coalesce(text, '') AS text) AS said",
        f"'{side}' AS side",
    ).filter("pair IS NOT NULL")


def _render_turns(turns_col: str, template: ChatTemplate) -> Column:
    def render_turn(turn: Column) -> Column:
        return concat(
            lit(template.opening),
            turn["role"],
            lit("\n"),
            turn["text"],
            lit(template.closing),
        )

    return array_join(transform(turns_col, render_turn), "")


def _encode_turns(
    turn_lists: pa.ListArray, encoder: Encoder, trained_roles: list[str]
) -> list[pa.Array]:
    """Return the turn count, token ids and loss mask for each list of turns."""
    turn_counts, (roles, texts) = (
        turn_lists.value_lengths(),
        turn_lists.flatten().flatten(),
    )
    headers = encoder.encode(pc.binary_join_element_wise(roles, "", "\n"))
    bodies = encoder.encode(texts)
    header_sizes = headers.value_lengths().to_numpy()
    body_sizes = bodies.value_lengths().to_numpy()
    bounds = lengths_to_bounds(header_sizes + body_sizes + 2)
    opening_id = encoder.tokenizer.get_vocab_size()
    body_starts = bounds[:-1] + 1 + header_sizes

    ids = np.full(bounds[-1], opening_id + 1, np.int32)
    mask = np.zeros(bounds[-1], np.int8)
    ids[bounds[:-1]] = opening_id
    ids[concat_ranges(bounds[:-1] + 1, header_sizes)] = headers.flatten().to_numpy()
    ids[concat_ranges(body_starts, body_sizes)] = bodies.flatten().to_numpy()
    is_trained_role = pc.is_in(roles, pa.array(trained_roles, pa.string())).to_numpy(
        zero_copy_only=False
    )
    mask[
        concat_ranges(body_starts[is_trained_role], body_sizes[is_trained_role] + 1)
    ] = 1
    list_bounds = bounds[lengths_to_bounds(turn_counts.to_numpy())]
    return [
        turn_counts,
        to_list_column(ids, list_bounds),
        to_list_column(mask, list_bounds),
    ]
