"""Session helpers: the UTC clock the library relies on and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Report times carry no zone and are read as UTC; calendar parts are taken in UTC too."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting points at storage every executor can reach. Only when it is unset,
    as in a local test session, is a fresh folder created and registered. Elsewhere executors would
    write to disks of their own, so a missing setting is an error.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="meteoframe-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder path, unique to this call, under the shared work folder."""
    return f"{work_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def join_path(*parts: str) -> str:
    """Join URI parts with '/', which works for local paths and object-store URIs alike."""
    head, *rest = parts
    return "/".join([head.rstrip("/")] + [p.strip("/") for p in rest])


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Makes this package importable by Python workers (like ``--py-files``), once per
    application. The archive is written under the shared work folder. Needed only by steps that
    run Python inside tasks."""
    import io
    import os
    import zipfile

    from .sources.files import open_output

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(pkg_dir)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for base, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(base, name)
                    z.write(full, os.path.relpath(full, root))
    target = join_path(new_run_dir(spark, "py"), "meteoframe.zip")
    with open_output(target) as out:
        out.write(buf.getvalue())
    sc.addPyFile(target)
    _SHIPPED.add(app)
