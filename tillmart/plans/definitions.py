"""Load and render each result's SQL definition, stored as ``sql/<name>.sql`` next to its code.

In a template, ``$name`` refers to another definition, a source table or a parameter, and ``$_name``
inlines a shared fragment. The dashboard views and their dependencies down to the published tables
are plain SQL that runs on both Spark and DuckDB; their only business logic is the weekly
comparison. The other definitions never run in a job: the tests run them in DuckDB and compare the
results with those of the DataFrame code.
"""

import re
from collections.abc import Callable, Collection, Iterable
from dataclasses import asdict
from functools import cache
from importlib.resources import files
from string import Template

from tillmart.analysis.products import CLASS_DESCRIPTIONS
from tillmart.analysis.suppliers import PRIORITY_OUTCOMES
from tillmart.functions.cleaning import MISSING_MARKERS, WHITE_SPACE
from tillmart.functions.sql import literal
from tillmart.labels import SCENARIOS
from tillmart.settings import DEFAULTS, Settings


@cache
def _load_templates() -> dict[str, Template]:
    folders = (package / "sql" for package in files("tillmart").iterdir())
    return {
        file.name.removesuffix(".sql"): Template(file.read_text(encoding="utf-8"))
        for folder in folders
        if folder.is_dir()
        for file in folder.iterdir()
    }


def names() -> set[str]:
    """Return the names of all definitions, excluding shared fragments."""
    return {name for name in _load_templates() if not name.startswith("_")}


def resolve_build_order(
    targets: Iterable[str], given: Collection[str] = ()
) -> list[list[str]]:
    """Topologically sort ``targets`` and their dependencies into layers, stopping at ``given``."""
    buildable = names().difference(given)
    levels: dict[str, int] = {}

    def get_level(name: str) -> int:
        if name not in levels:
            dependencies = buildable.intersection(
                _expand_template(name).get_identifiers()
            )
            levels[name] = 1 + max(map(get_level, dependencies), default=0)
        return levels[name]

    max_level = max(map(get_level, targets))
    return [
        sorted(name for name in levels if levels[name] == i)
        for i in range(1, max_level + 1)
    ]


def render_statement(
    name: str, settings: Settings, resolve_relation: Callable[[str], str] = str
) -> str:
    """Render a definition with its parameters, mapping table names through ``resolve_relation``."""
    template = _expand_template(name)
    parameters = _template_parameters(settings)
    return template.substitute(
        {
            key: parameters.get(key, resolve_relation(key))
            for key in template.get_identifiers()
        }
    )


def render_standalone_query(name: str) -> str:
    """Render ``name`` as a single DuckDB query over the source tables, with default settings."""
    steps = (step for layer in resolve_build_order([name]) for step in layer)
    ctes = ",\n".join(
        f"{step} AS (\n{render_statement(step, DEFAULTS)})" for step in steps
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _expand_template(name: str) -> Template:
    text = _load_templates()[name].template
    return Template(
        re.sub(r"\$(_\w+)", lambda match: _load_templates()[match[1]].template, text)
    )


def _template_parameters(settings: Settings) -> dict[str, object]:
    period = settings.period
    return {
        "last_year": period.last_year,
        "this_year": period.this_year,
        "next_year": period.next_year,
        "white_space": " || ".join(
            f"chr({ord(character)})" for character in WHITE_SPACE
        ),
        "missing_markers": ", ".join(map(literal, MISSING_MARKERS)),
        "class_wording": _render_numbered_rows(CLASS_DESCRIPTIONS.items()),
        "priority_wording": _render_numbered_rows(PRIORITY_OUTCOMES),
        "scenario_wording": _render_numbered_rows(
            (s.label, s.name, s.description) for s in SCENARIOS
        ),
        "ordinary_weeks_compete": settings.ordinary_weeks_compete,
        **asdict(settings.classes),
        **asdict(settings.risk),
    }


def _render_numbered_rows(rows: Iterable[Iterable[str]]) -> str:
    numbered = enumerate(rows, start=1)
    return ", ".join(
        f"({number}, {', '.join(map(literal, row))})" for number, row in numbered
    )
