"""Output and checkpoint locations for a job."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from staylens.scratch import create_scratch_folder
from staylens.sources.files import Files
from staylens.streaming.runner import StreamRunner


@dataclass(frozen=True)
class Workspace:
    """Provides each output's location (`workspace / name`) and stream runner (`runner(name)`)."""

    output: Files
    checkpoints: str

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        folder: str | None = None,
        file_format: str = "parquet",
    ) -> "Workspace":
        """Open the workspace in `folder`, or a temporary one that lasts until the application ends.

        Queries restarted in the same folder resume from their checkpoints.
        """
        folder = folder or create_scratch_folder(spark, "job")
        return cls(Files(f"{folder}/output", file_format), f"{folder}/checkpoints")

    def __truediv__(self, name: str) -> Files:
        return self.output / name

    def runner(self, name: str, interval: str | None = None) -> StreamRunner:
        """Return a runner that uses the checkpoint for the output `name`."""
        return StreamRunner(f"{self.checkpoints}/{name}", interval)
