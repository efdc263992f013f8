"""End-to-end job orchestration, from feed frames and quotes to the serving table."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tapeline.schemas import ARRIVAL_ORDER
from tapeline.streaming.ingest import IngestJob, QuoteLoadJob
from tapeline.streaming.job import await_all
from tapeline.streaming.serving import ServingJob
from tapeline.streaming.transform import ReplayJob, TransformJob, processed_records


def run_pipeline(frames: DataFrame, responses: DataFrame, folder: str) -> ServingJob:
    """Run quote loading, ingest, transform and serving sequentially, each on the upstream output.

    `frames` is a streaming DataFrame and `responses` a batch DataFrame. Reruns are incremental. The result
    does not depend on timing: every tick gets its point-in-time high and low.
    """
    spark = frames.sparkSession
    ingest = IngestJob(spark, f"{folder}/ingest")
    ingest.store.load_quotes(responses)
    ingest.run(frames)
    transform = ReplayJob(
        spark, f"{folder}/transform", ingest.store.daily_closes
    ).run_after(ingest)
    return ServingJob(spark, f"{folder}/serving", ARRIVAL_ORDER).run(
        processed_records(spark, transform.folder)
    )


class Services(NamedTuple):
    """The transform job and the active quote loading, ingest and transform queries."""

    transform: TransformJob
    queries: list[StreamingQuery]

    def catch_up(self) -> None:
        """Block until every query has processed all available input."""
        for query in self.queries:
            query.processAllAvailable()


@contextmanager
def running_services(
    frames: DataFrame, responses: DataFrame, folder: str, every: str | None = None
) -> Iterator[Services]:
    """Run ingest, quote loading and transform on the `frames` and `responses` streams until the context exits.

    The jobs share one statistics store, and each transform micro-batch reads its current contents.
    """
    spark = frames.sparkSession
    ingest = IngestJob(spark, f"{folder}/ingest")
    quote_loader = QuoteLoadJob(spark, f"{folder}/quotes", ingest.store)
    services = Services(
        TransformJob(spark, f"{folder}/transform", ingest.store.daily), []
    )
    with ExitStack() as stack:
        for job, stream in (
            (quote_loader, responses),
            (ingest, frames),
            (services.transform, ingest.records()),
        ):
            services.queries.append(job.start(stream, every or "0 seconds"))
            stack.callback(services.queries[-1].stop)
        yield services


def run_services_concurrently(
    frames: DataFrame, responses: DataFrame, folder: str, every: str | None = None
) -> TransformJob:
    """Run the `running_services` jobs until they catch up or, if `every` is set, until stopped or one fails."""
    with running_services(frames, responses, folder, every) as services:
        if every:
            await_all(services.queries)
        else:
            services.catch_up()
    return services.transform
