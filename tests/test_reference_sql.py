"""Every query that has reference SQL returns exactly what the SQL returns."""

from __future__ import annotations

import pytest

from handlog.oracle import reference_sql
from handlog.plans import jobs
from tests.compare import diff, rows_of_duck, rows_of_spark
from tests.conftest import data_folder, duck

JOB_OF = {"hands": jobs.hands_table}


STREAMS = {"stream_hand_events", "stream_ingest_event_files"}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(set(reference_sql()) - STREAMS))
def test_matches_reference_sql(spark, name, scale):
    folder = data_folder(scale)
    job = JOB_OF.get(name) or getattr(jobs, name)
    df = job(spark, folder)
    got = rows_of_spark(df)
    want = rows_of_duck(duck(folder), reference_sql()[name], [f'"{c}"' for c in df.columns])
    problem = diff(got, want)
    assert not problem, problem
