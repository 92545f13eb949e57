"""Entity versions and the company register equal a replay, request by request."""

from __future__ import annotations

import pytest

from kontor.plans.companies import company_register
from kontor.plans.entities import COMPANY_PROFILE_COLUMNS, COMPANY_REQUIRED, TABLE_OF
from kontor.plans.versions import TRACKED, entity_versions
from kontor.sources.tables import Tables
from oracle import norm
from sequential import State, body_of, decimal, integer, text


def requests(*logs):
    """One copy of every request, in the order of receipt."""
    first: dict[str, dict] = {}
    for log in logs:
        for r in (row.asDict() for row in log.collect()):
            if r["request_id"] not in first or r["logged_at"] < first[r["request_id"]]["logged_at"]:
                first[r["request_id"]] = r
    return sorted(first.values(), key=lambda r: (r["received_at"], r["request_id"]))


def same(found, expected: list[dict]) -> None:
    rows = sorted(repr(norm(r)) for r in found.collect())
    assert len(rows) == len(expected)
    assert rows == sorted(repr(norm({c: r.get(c) for c in found.columns})) for r in expected)


@pytest.mark.parametrize("which", ["small", "odd", "sf001"])
def test_versions(spark, request, which):
    t = Tables(spark, request.getfixturevalue(which))
    tracked = [*TRACKED, "status"]
    versions, now, rules = [], {}, State({})
    last = {}

    def begin(entity, key, values, since):
        old = now.get((entity, key))
        if old:
            old["valid_to"] = since
        row = {c: values.get(c) for c in tracked} | {
            "entity": entity, "id": key, "version": old["version"] + 1 if old else 1,
            "valid_from": since, "valid_to": None}
        now[entity, key] = row
        versions.append(row)

    for entity, table in TABLE_OF.items():
        rows = [r.asDict() for r in t.get(table).collect()]
        last[entity] = max((r["id"] for r in rows), default=299999)
        for r in rows:
            begin(entity, r["id"], r, None)
    for r in requests(t.write_requests):
        _, _, action, *rest = r["path"].split("/")
        entity = next((e for e in TABLE_OF if action.lower().removesuffix("s").endswith(e)), None)
        if entity is None:
            continue
        if r["method"] == "DELETE":
            key = int(rest[0]) if rest and rest[0].isascii() and rest[0].isdigit() else None
            row = now.get((entity, key))
            if row and entity != "product":
                now.pop((entity, key))["valid_to"] = r["received_at"]
            elif row and row["status"] != "trash":
                begin(entity, key, row | {"status": "trash"}, r["received_at"])
            continue
        b = body_of(r["body"])
        values = b and rules.entity_values(entity, b)
        if not values:
            continue
        if action.startswith("create"):
            last[entity] += 1
            status = {"status": "notTrash"} if entity == "product" else {}
            begin(entity, last[entity], values | status, r["received_at"])
        else:
            row = now.get((entity, integer(b.get("id"))))
            if row and any(row[c] != values[c] for c in tracked if c in values):
                begin(entity, row["id"], row | values, r["received_at"])
    same(entity_versions(spark, t), versions)
    assert any(v["version"] > 1 for v in versions)


@pytest.mark.parametrize("which", ["small", "odd", "sf001"])
def test_company_register(spark, request, which):
    t = Tables(spark, request.getfixturevalue(which))
    companies = {r.id: r.asDict() | {"changes": 0} for r in t.company_data.collect()}
    logos: dict[int, list[str]] = {}
    for r in t.company_logo.collect():
        logos.setdefault(r.company_id, []).append(r.image)
    for r in requests(t.company_requests, t.write_requests):
        action, b = r["path"].split("/")[2], body_of(r["body"])
        if b is None or action not in ("createCompanyData", "updateCompanyDetail", "change_image"):
            continue
        new = action == "createCompanyData"
        key = r.get("new_id") if new else integer(b.get("companyId"))
        if key is None or (key in companies) == new:
            continue
        if action == "change_image":
            if b.get("image") is None:
                continue
            logos[key] = ["/company_logo/" + text(b["image"])] * max(1, len(logos.get(key, [])))
        else:
            profile = {c: text(b.get(c)) for c in COMPANY_PROFILE_COLUMNS}
            profile["gst_amount"] = decimal(b.get("gst"), 3)
            if profile["gst_amount"] is None or any(profile[c] is None for c in COMPANY_REQUIRED) or any(
                    len(profile[c] or "") > 255 for c in COMPANY_PROFILE_COLUMNS if c != "terms"):
                continue
            if new:
                companies[key] = {"id": key, "created_at": r["received_at"], "changes": 0}
            companies[key] |= profile
        companies[key]["changes"] += 1
    expected = [c | {"image": min(logos.get(k, []), default=None, key=str.encode)}
                for k, c in companies.items()]
    same(company_register(spark, t), expected)
    assert len(expected) > 2
