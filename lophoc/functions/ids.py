"""Deterministic ids for new rows, and upload URLs.

New rows get ids derived from their natural key (or request sequence) and a
namespace, in UUID layout.  A retried task, a recomputed partition after a
lost executor, or a rerun of the whole job therefore produce the same ids.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UPLOAD_PREFIX = "/uploads/"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def row_id(namespace: str, *key) -> Column:
    """md5 of the namespace and key parts, laid out as a UUID string."""
    h = F.md5(F.concat_ws("|", F.lit(namespace), *[F.coalesce(_col(k).cast("string"), F.lit("\u0000")) for k in key]))
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )


def upload_url(path, salt=None) -> Column:
    """'/uploads/<hash>[.ext]' for a stored file, keeping the original extension."""
    p = _col(path)
    ext = F.regexp_extract(p, r"(\.[^./]*)$", 1)
    parts = [p] if salt is None else [p, _col(salt)]
    return F.concat(F.lit(UPLOAD_PREFIX), F.md5(F.concat_ws("|", *parts)), ext)


def stored_name(url) -> Column:
    """The stored file name of an upload URL; NULL when it lacks the '/uploads/' prefix."""
    u = _col(url)
    return F.when(u.startswith(UPLOAD_PREFIX), F.substring(u, len(UPLOAD_PREFIX) + 1, 1 << 30))
