"""Table-level jobs: each takes a session and a folder of input tables.

Every job reads the tables it needs from ``folder`` with their declared
schemas and returns the result DataFrame, so the same plan runs over a day of
data or a year of it.
"""

from importlib import import_module

JOB_MODULES = ("traffic", "urls", "marketing", "ads", "feeds", "usage", "devices",
               "logins", "streams",
               "payment_streams")


def find_job(name: str):
    """The job function called ``name`` in one of the job modules, or None."""
    for module in JOB_MODULES:
        try:
            mod = import_module(f"{__name__}.{module}")
        except ModuleNotFoundError:
            continue
        job = getattr(mod, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    return None
