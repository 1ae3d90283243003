"""Stopping a job at the moment when it is about to publish a change to a table."""

from collections.abc import Callable
from itertools import count
from unittest.mock import patch

from pyspark.errors import StreamingQueryException

from tillcast.sources.files import Folder


class Stopped(Exception):
    """Stands for a crash, made up for the tests."""


def run_with_simulated_crashes(job: Callable[[], object]) -> int:
    """Rerun a job until it ends, stopping every attempt before its second change. Returns the number of stops."""
    publish = Folder.publish_text
    for stops in range(20):
        changes = count()

        def publish_once(folder, name, text):
            creates_table = name.endswith("0000000001.json")
            if not creates_table and next(changes):
                raise Stopped
            publish(folder, name, text)

        try:
            with patch.object(Folder, "publish_text", publish_once):
                job()
        except (Stopped, StreamingQueryException) as error:
            if not isinstance(error, Stopped) and Stopped.__name__ not in str(error):
                raise
        else:
            return stops
    raise AssertionError("The job makes no progress between stops.")
