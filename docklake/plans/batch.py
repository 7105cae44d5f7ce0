"""The end-to-end batch pipeline, from source files to exported CSV files."""

from pyspark.sql.types import StructType

from docklake.cleaning.stations import prepare_stations
from docklake.lake import Lake
from docklake.plans.curation import build_curated
from docklake.plans.ingestion import Sources, ingest
from docklake.plans.reporting import export_results, run_analyses


def run_batch(
    lake: Lake, sources: Sources, export_folder: str
) -> dict[str, StructType]:
    """Ingest, clean, analyse and export, and return the schema of each exported result.

    Each stage reads the previous stage's output, and an error stops the pipeline. Ingestion skips data that is
    already landed and the other stages overwrite their output, so the pipeline is safe to rerun after a failure.
    """
    ingest(lake, sources)
    build_curated(lake, prepare_stations(lake.read_stations()))
    schemas = run_analyses(lake.curated.read_partition(), lake.results)
    export_results(lake.spark, lake.results, export_folder)
    return schemas
