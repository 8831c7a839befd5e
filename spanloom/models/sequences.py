"""A first-order Markov model of transitions between operations within a request.

A null ``previous`` marks the start of a trace and a null ``following`` marks its end.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_prepend,
    arrays_zip,
    avg,
    col,
    count,
    count_distinct,
    expr,
    inline,
    ln,
    zeroifnull,
)

from spanloom.operators.skew import lookup_join
from spanloom.sources.sinks import write_table
from spanloom.sources.sizes import materialize_if_large

STEP_COUNTS = "step_counts"


def call_sequences(spans: DataFrame) -> DataFrame:
    """Return each trace's distinct ``operation_names``, sorted by earliest start, then arrival."""
    return (
        spans.groupBy("trace_id", "operation_name")
        .agg(F.min("start_ns").alias("start_ns"), F.min("seq").alias("seq"))
        .groupBy("trace_id")
        .agg(
            expr(
                "sort_array(collect_list(struct(start_ns, seq, operation_name))).operation_name"
            ).alias("operation_names")
        )
    )


def _extract_transitions(sequences: DataFrame) -> DataFrame:
    names = col("operation_names")
    pairs = arrays_zip(array_prepend(names, None), array_append(names, None))
    return sequences.select("trace_id", inline(pairs).alias("previous", "following"))


def _fill_null_join_keys(transitions: DataFrame) -> DataFrame:
    """Replace null keys with a sentinel so they can join, prefixing names to avoid collisions."""
    return transitions.withColumns(
        {
            name: expr(f"coalesce('+' || {name}, '')")
            for name in ("previous", "following")
        }
    )


def count_transitions(sequences: DataFrame) -> DataFrame:
    """Fit the model by counting how many ``times`` each transition occurs."""
    return (
        _extract_transitions(sequences)
        .groupBy("previous", "following")
        .agg(count("*").alias("times"))
    )


def score_sequences(sequences: DataFrame, counts: DataFrame) -> DataFrame:
    """Return each trace's mean and max surprisal (negative log smoothed transition probability)."""
    vocab_size = counts.select(count_distinct("following") + 1).scalar()
    model = _fill_null_join_keys(counts)
    outgoing_counts = model.groupBy("previous").agg(F.sum("times").alias("departures"))

    transitions = _fill_null_join_keys(_extract_transitions(sequences))
    transitions = lookup_join(
        transitions, model, ["previous", "following"], "left", spread_by=["trace_id"]
    )
    transitions = lookup_join(
        transitions, outgoing_counts, ["previous"], "left", spread_by=["trace_id"]
    )
    surprisal = ln((zeroifnull("departures") + vocab_size) / (zeroifnull("times") + 1))
    return (
        transitions.withColumn("surprise", surprisal)
        .groupBy("trace_id")
        .agg(
            (count("*") - 1).cast("int").alias("operations"),
            avg("surprise").alias("surprise"),
            F.max("surprise").alias("worst_surprise"),
        )
    )


def fit_and_score(spans: DataFrame, output: str) -> DataFrame:
    """Fit on ``spans``, write the model as ``step_counts``, and score the same traces."""
    sequences = materialize_if_large(call_sequences(spans))
    counts = write_table(count_transitions(sequences), f"{output}/{STEP_COUNTS}")
    return score_sequences(sequences, counts)
