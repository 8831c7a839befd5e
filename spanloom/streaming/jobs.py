"""Starting, draining and stopping streaming jobs."""

from collections.abc import Callable

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

COMMIT_INTERVAL_MS = 2_000


class LiveJob:
    """One or more chained streaming queries, each reading the previous stage's stored output."""

    def __init__(self, *stages: DataStreamWriter) -> None:
        self.stages = stages
        self.queries: list[StreamingQuery] = []

    def then(self, downstream: "LiveJob") -> "LiveJob":
        """Return a job that chains this one with ``downstream``, which reads its output."""
        return LiveJob(*self.stages, *downstream.stages)

    def catch_up(self) -> None:
        """Process all input that has arrived since the last run, stage by stage, and stop."""
        for stage in self.stages:
            stage.trigger(availableNow=True).start().awaitTermination()

    def start(self, interval_ms: int = COMMIT_INTERVAL_MS) -> "LiveJob":
        """Start any unstarted stages in the background, triggering every ``interval_ms``."""
        interval = f"{interval_ms} milliseconds"
        try:
            for stage in self.stages[len(self.queries) :]:
                self.queries.append(stage.trigger(processingTime=interval).start())
        except BaseException:
            self.stop()
            raise
        return self

    def drain(self) -> None:
        """Block until the running stages have processed all available input."""
        for query in self.queries:
            query.processAllAvailable()

    def wait(self, until: Callable[[], bool] = lambda: False) -> None:
        """Block until a stage terminates or ``until`` returns True. Propagate stage failures."""
        while self.queries and not until():
            if any(query.awaitTermination(1) for query in self.queries):
                return

    def stop(self) -> None:
        """Stop all stages. An interrupted micro-batch is retried on restart."""
        active_queries, self.queries = self.queries, []
        for query in active_queries:
            query.stop()

    def __enter__(self) -> "LiveJob":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.stop()
