"""Cohort definitions (OHDSI-style JSON) as a small validated spec.

Only the clauses this library evaluates are accepted; any other clause, or a
supported clause with an option that is not evaluated, raises
``UnsupportedDefinition`` instead of being ignored, because an ignored clause
yields a plausible but wrong cohort.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from orrery.operators.cohorts import DOMAINS


class UnsupportedDefinition(ValueError):
    """The definition uses a clause or option that is not evaluated."""


class InvalidDefinition(ValueError):
    """The definition is not valid JSON or lacks a required part."""


@dataclass(frozen=True)
class Criterion:
    domain: str  # a key of DOMAINS
    codeset_id: int
    first: bool = False  # only the person's earliest matching day ever


@dataclass(frozen=True)
class WindowedCriterion:
    criterion: Criterion
    start_offset: int | None  # days relative to the entry; None is unbounded
    end_offset: int | None
    occurrence_type: int  # 0 exactly, 1 at most, 2 at least
    occurrence_count: int


@dataclass(frozen=True)
class InclusionRule:
    name: str
    mode: str  # ALL or ANY
    criteria: tuple[WindowedCriterion, ...]


@dataclass(frozen=True)
class FixedDuration:
    """Membership ends ``offset`` days after entry."""

    offset: int


@dataclass(frozen=True)
class DrugEra:
    """Membership ends ``offset`` days after continuous use of a drug: exposures at most ``gap_days`` apart."""

    codeset_id: int
    gap_days: int
    offset: int


@dataclass(frozen=True)
class CohortSpec:
    codeset_ids: tuple[int, ...]
    primary: tuple[Criterion, ...]
    prior_days: int = 0
    post_days: int = 0
    primary_limit: str = "First"
    qualified_limit: str = "First"
    expression_limit: str = "First"
    inclusion_rules: tuple[InclusionRule, ...] = ()
    censoring: tuple[Criterion, ...] = ()
    end_strategy: FixedDuration | DrugEra | None = None
    era_pad: int = 0
    censor_start: str | None = None
    censor_end: str | None = None
    n_items: int = 0
    labels: dict = field(default_factory=dict, compare=False)


_TOP_LEVEL = {
    "ConceptSets", "PrimaryCriteria", "QualifiedLimit", "ExpressionLimit", "InclusionRules",
    "CensoringCriteria", "CollapseSettings", "CensorWindow", "EndStrategy", "cdmVersionRange", "Title", "Description",
}
_LIMITS = {"First", "Last", "All"}


def _only(obj: dict, allowed: set[str], where: str) -> None:
    extra = set(obj) - allowed
    if extra:
        raise UnsupportedDefinition(f"{where}: unsupported clause(s) {sorted(extra)}")


def _criterion(obj: dict, where: str, may_be_first: bool = False) -> Criterion:
    if not isinstance(obj, dict) or len(obj) != 1:
        raise UnsupportedDefinition(f"{where}: expected one criterion, got {obj!r}")
    (kind, body), = obj.items()
    if kind not in DOMAINS:
        raise UnsupportedDefinition(f"{where}: unsupported criterion type {kind!r}")
    body = body or {}
    _only(body, {"CodesetId", "First"} if may_be_first else {"CodesetId"}, f"{where}.{kind}")
    if body.get("CodesetId") is None:
        raise UnsupportedDefinition(f"{where}.{kind}: a criterion without a code set is not supported")
    return Criterion(kind, int(body["CodesetId"]), bool(body.get("First")))


def _end_strategy(obj: dict | None) -> FixedDuration | DrugEra | None:
    if not obj:
        return None
    _only(obj, {"DateOffset", "CustomEra"}, "EndStrategy")
    if len(obj) != 1:
        raise UnsupportedDefinition("EndStrategy: more than one strategy")
    if "DateOffset" in obj:
        body = obj["DateOffset"]
        _only(body, {"DateField", "Offset"}, "EndStrategy.DateOffset")
        if body.get("DateField", "StartDate") != "StartDate":
            raise UnsupportedDefinition(f"EndStrategy.DateOffset: unsupported DateField {body['DateField']!r}")
        return FixedDuration(int(body.get("Offset") or 0))
    body = obj["CustomEra"]
    _only(body, {"DrugCodesetId", "GapDays", "Offset"}, "EndStrategy.CustomEra")
    if body.get("DrugCodesetId") is None:
        raise UnsupportedDefinition("EndStrategy.CustomEra: no DrugCodesetId")
    return DrugEra(int(body["DrugCodesetId"]), int(body.get("GapDays") or 0), int(body.get("Offset") or 0))


def _limit(obj: dict | None, where: str) -> str:
    kind = (obj or {}).get("Type", "First")
    if kind not in _LIMITS:
        raise UnsupportedDefinition(f"{where}: unsupported limit {kind!r}")
    _only(obj or {}, {"Type"}, where)
    return kind


def _offset(bound: dict | None, where: str) -> int | None:
    if bound is None:
        return None
    _only(bound, {"Days", "Coeff"}, where)
    if bound.get("Days") is None:
        return None
    return int(bound["Days"]) * int(bound.get("Coeff", 1))


def parse_definition(text: str) -> CohortSpec:
    """Parse and validate a cohort definition."""
    try:
        d = json.loads(text)
    except json.JSONDecodeError as exc:
        raise InvalidDefinition(f"definition is not valid JSON: {exc}") from exc
    if not isinstance(d, dict):
        raise InvalidDefinition("definition must be a JSON object")
    _only(d, _TOP_LEVEL, "definition")
    sets = d.get("ConceptSets") or []
    codeset_ids = []
    n_items = 0
    for cs in sets:
        _only(cs, {"id", "name", "expression"}, "ConceptSets[]")
        for item in (cs.get("expression") or {}).get("items") or []:
            _only(item, {"concept", "includeDescendants", "isExcluded", "includeMapped"}, "ConceptSets[].items[]")
            if item.get("includeMapped"):
                raise UnsupportedDefinition("ConceptSets[].items[].includeMapped: mapped concepts are not supported")
            n_items += 1
        codeset_ids.append(int(cs["id"]))

    pc = d.get("PrimaryCriteria")
    if not pc:
        raise InvalidDefinition("definition has no PrimaryCriteria")
    _only(pc, {"CriteriaList", "ObservationWindow", "PrimaryCriteriaLimit"}, "PrimaryCriteria")
    primary = tuple(_criterion(c, "PrimaryCriteria.CriteriaList[]", may_be_first=True) for c in pc.get("CriteriaList") or [])
    if not primary:
        raise InvalidDefinition("PrimaryCriteria.CriteriaList is empty")
    ow = pc.get("ObservationWindow") or {}
    _only(ow, {"PriorDays", "PostDays"}, "ObservationWindow")

    rules = []
    for rule in d.get("InclusionRules") or []:
        _only(rule, {"name", "description", "expression"}, "InclusionRules[]")
        expr = rule.get("expression") or {}
        _only(expr, {"Type", "CriteriaList", "DemographicCriteriaList", "Groups"}, "InclusionRules[].expression")
        if expr.get("DemographicCriteriaList") or expr.get("Groups"):
            raise UnsupportedDefinition("demographic criteria and nested groups are not supported")
        mode = expr.get("Type", "ALL")
        if mode not in ("ALL", "ANY"):
            raise UnsupportedDefinition(f"inclusion rule type {mode!r} is not supported")
        crits = []
        for c in expr.get("CriteriaList") or []:
            _only(c, {"Criteria", "StartWindow", "Occurrence"}, "InclusionRules[].CriteriaList[]")
            sw = c.get("StartWindow") or {}
            _only(sw, {"Start", "End"}, "StartWindow")
            occ = c.get("Occurrence") or {"Type": 2, "Count": 1}
            _only(occ, {"Type", "Count"}, "Occurrence")
            crits.append(
                WindowedCriterion(
                    _criterion(c["Criteria"], "InclusionRules[].Criteria"),
                    _offset(sw.get("Start"), "StartWindow.Start"),
                    _offset(sw.get("End"), "StartWindow.End"),
                    int(occ.get("Type", 2)),
                    int(occ.get("Count", 1)),
                )
            )
        rules.append(InclusionRule(rule.get("name", ""), mode, tuple(crits)))

    censoring = tuple(_criterion(c, "CensoringCriteria[]") for c in d.get("CensoringCriteria") or [])
    collapse = d.get("CollapseSettings") or {"CollapseType": "ERA", "EraPad": 0}
    _only(collapse, {"CollapseType", "EraPad"}, "CollapseSettings")
    if collapse.get("CollapseType", "ERA") != "ERA":
        raise UnsupportedDefinition(f"collapse type {collapse.get('CollapseType')!r} is not supported")
    window = d.get("CensorWindow") or {}
    _only(window, {"StartDate", "EndDate"}, "CensorWindow")

    spec = CohortSpec(
        codeset_ids=tuple(codeset_ids),
        primary=primary,
        prior_days=int(ow.get("PriorDays", 0) or 0),
        post_days=int(ow.get("PostDays", 0) or 0),
        primary_limit=_limit(pc.get("PrimaryCriteriaLimit"), "PrimaryCriteriaLimit"),
        qualified_limit=_limit(d.get("QualifiedLimit"), "QualifiedLimit"),
        expression_limit=_limit(d.get("ExpressionLimit"), "ExpressionLimit"),
        inclusion_rules=tuple(rules),
        censoring=censoring,
        end_strategy=_end_strategy(d.get("EndStrategy")),
        era_pad=int(collapse.get("EraPad", 0) or 0),
        censor_start=window.get("StartDate"),
        censor_end=window.get("EndDate"),
        n_items=n_items,
        labels={"names": [cs.get("name") for cs in sets]},
    )
    used = {c.codeset_id for c in spec.primary} | {c.codeset_id for c in spec.censoring} | {
        w.criterion.codeset_id for r in spec.inclusion_rules for w in r.criteria
    }
    if isinstance(spec.end_strategy, DrugEra):
        used.add(spec.end_strategy.codeset_id)
    missing = used - set(spec.codeset_ids)
    if missing:
        raise InvalidDefinition(f"criteria refer to undefined code sets {sorted(missing)}")
    return spec
