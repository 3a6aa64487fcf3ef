"""Registry of the built-in and custom tables and quality rules used by the daily job."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from lakelayers.jobs.models import GOLD_MODELS, SILVER_MODELS, Model
from lakelayers.operators.quality import QualityRules
from lakelayers.plans.histories import snapshot_name
from lakelayers.plans.rules import ALL_RULES
from lakelayers.plans.source_tables import MODELLED_SOURCES, SOURCES
from lakelayers.sources.warehouse import BRONZE, GOLD, SILVER, SNAPSHOTS


class Project:
    """The built-in tables and rules, extended with custom ``models`` and with ``rules`` keyed by table name.

    A model may depend on built-in tables and on models listed before it, but silver models cannot depend on gold.
    Custom rules for a built-in table replace its default rules.
    """

    def __init__(
        self,
        models: Sequence[Model] = (),
        rules: Mapping[str, QualityRules] | None = None,
    ):
        self.layers = {source.name: BRONZE for source in SOURCES}
        self.layers |= {snapshot_name(source): SNAPSHOTS for source in MODELLED_SOURCES}
        self.models: dict[str, Model] = {}
        for model in (*SILVER_MODELS, *GOLD_MODELS, *models):
            self._add(model)
        if unknown_tables := sorted(set(rules or {}) - {*ALL_RULES, *self.models}):
            raise ValueError(
                f"There are rules for unknown tables: {', '.join(unknown_tables)}"
            )
        self.rules = {**ALL_RULES, **(rules or {})}

    def with_upstream(self, names: Iterable[str]) -> list[str]:
        """Return the given table names and all their upstream dependencies, in build order."""
        required_tables = set(self.select(names))
        for model in reversed(self.models.values()):
            if model.name in required_tables:
                required_tables.update(model.inputs)
        return [name for name in self.layers if name in required_tables]

    def select(self, names: Iterable[str] | None) -> list[str]:
        """Validate and return the given table names, or all table names if ``names`` is ``None``."""
        selected = list(self.layers if names is None else names)
        if not selected or not set(selected) <= set(self.layers):
            raise ValueError(f"Select tables from: {', '.join(self.layers)}")
        return selected

    def _add(self, model: Model) -> None:
        if model.name in self.layers or model.layer not in (SILVER, GOLD):
            raise ValueError(
                f"Model {model.name} needs a name of its own and the layer {SILVER} or {GOLD}."
            )
        allowed_inputs = {
            name
            for name, layer in self.layers.items()
            if layer != GOLD or model.layer == GOLD
        }
        if missing := sorted(set(model.inputs) - allowed_inputs):
            raise ValueError(
                f"Model {model.name} reads tables that are not built before it: {', '.join(missing)}"
            )
        self.layers[model.name], self.models[model.name] = model.layer, model


DEFAULT_PROJECT = Project()
