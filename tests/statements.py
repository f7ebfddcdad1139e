"""Reference SQL by job name, for jobs with a matching constant in their package's ``sql`` module."""

import importlib

from rollbook import streaming
from rollbook.plans import cleaning, ingest, lookups, matching, merges, quality, reports

STATEMENTS = {
    name: statement
    for package in (
        cleaning,
        ingest,
        reports,
        quality,
        merges,
        matching,
        lookups,
        streaming,
    )
    for constant, statement in vars(
        importlib.import_module(f"{package.__name__}.sql")
    ).items()
    if (name := constant.lower()) in package.__all__
}
