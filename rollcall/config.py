"""Run settings shared by the jobs: the as-of day, the current year id and work folders."""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.sql import SparkSession

# The dashboard's cut-off day; everything after it is the future.
DEFAULT_AS_OF = dt.date(2024, 1, 30)


def school_first_year(day: dt.date) -> int:
    """Calendar year in which the school year containing ``day`` starts (1 July)."""
    return day.year - (1 if day.month < 7 else 0)


def year_id_for(day: dt.date) -> int:
    """SIS year id of the school year containing ``day``: 2023-24 is 33."""
    return school_first_year(day) - 1990


def work_root(spark: SparkSession) -> str:
    """Shared folder for job outputs, state and checkpoints.

    It is the cluster's ``spark.checkpoint.dir`` (or the checkpoint folder set
    on the SparkContext). A local session with neither gets a fresh folder under
    the system's temporary folder; on a cluster that is an error, since its
    machines do not share such a folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the whole cluster shares")
        import tempfile

        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="rollcall-"))
        path = spark.sparkContext.getCheckpointDir()
    return path.rstrip("/")


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A stable folder for one job's outputs below :func:`work_root`."""
    return "/".join([work_root(spark), "rollcall", *parts])


def dataset_key(base_dir: str) -> str:
    """Short stable name of a data folder, so outputs of different folders never mix."""
    return hashlib.sha1(base_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A folder no earlier run used, for runs that must start from empty state."""
    return job_dir(spark, *parts, uuid.uuid4().hex)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``rollcall`` importable in the session's Python workers.

    Jobs that run Python on executors (data sources, ``mapInArrow`` steps and
    state functions) call this first. The package is zipped once per
    application and added with ``addPyFile``, which Spark distributes to every
    executor; a worker that can already import the package is unaffected.
    """
    import os
    import tempfile
    import zipfile

    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="rollcall-code-")
    zpath = os.path.join(out_dir, "rollcall.zip")
    with zipfile.ZipFile(zpath, "w", zipfile.ZIP_DEFLATED) as z:
        for root, _dirs, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(root, f)
                    z.write(full, os.path.join("rollcall", os.path.relpath(full, pkg_dir)))
    sc.addPyFile(zpath)
    _SHIPPED.add(key)
