"""Fault injection helpers that simulate job crashes and task failures."""

from contextlib import contextmanager
from unittest import mock

from pyspark import TaskContext
from pyspark.sql.functions import udf

from citytrips.sources import files


class Stopped(Exception):
    """Raised by a test to simulate a job crash."""


@contextmanager
def stop_at_commit(table, after=False):
    """Raise ``Stopped`` just before a commit to ``table``, or just after it if ``after`` is set."""
    original_create_text = files.create_text

    def create_or_raise(spark, path, text):
        if f"/{table}/_commits/" not in path:
            return original_create_text(spark, path, text)
        if after:
            original_create_text(spark, path, text)
        raise Stopped(table)

    with mock.patch.object(files, "create_text", create_or_raise):
        yield


def fail_first_task_attempts(df):
    """Return the same rows, but fail the first attempt of every task that processes a row."""

    def fail_on_first_attempt():
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("The executor is lost")
        return True

    return df.filter(udf(fail_on_first_attempt, "boolean").asNondeterministic()())
