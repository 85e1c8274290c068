"""Text column helpers: name templates and identifier sanitising."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

PLACEHOLDER = re.compile(r"\{([^{}]+)\}")


def format_template(template: str, fields: Mapping[str, Column], dollar_to_underscore: bool = True) -> Column:
    """Fill ``{name}`` placeholders of a destination template from columns.

    The template is split once, when the plan is built.  A placeholder is
    replaced only by a non-null string value; otherwise its text stays.
    With ``dollar_to_underscore`` every ``$`` in the result becomes ``_``
    (warehouse table names may not hold ``$``).
    """
    parts: list[Column] = []
    pos = 0
    for m in PLACEHOLDER.finditer(template):
        if m.start() > pos:
            parts.append(F.lit(template[pos:m.start()]))
        name = m.group(1)
        literal = F.lit(m.group(0))
        parts.append(F.coalesce(fields[name], literal) if name in fields else literal)
        pos = m.end()
    if pos < len(template):
        parts.append(F.lit(template[pos:]))
    out = F.concat(*parts) if parts else F.lit("")
    return F.regexp_replace(out, r"\$", "_") if dollar_to_underscore else out


def sanitize_name(name: Column) -> Column:
    """Warehouse-safe name: whitespace runs become ``_``; ``'`` and ``/`` are removed."""
    return F.regexp_replace(F.regexp_replace(name, r"\s+", "_"), "['/]", "")
