"""Tests for lead and agency metrics against manually calculated results."""

from datetime import date

import pytest

from forecourt.jobs import agencies, leads
from tests.support.results import collect_by_key, collect_rows
from tests.support.rows import lead

JANUARY, FEBRUARY, MARCH = (date(2026, month, 1) for month in (1, 2, 3))


def approved_lead(
    lead_id: int, decided_at: str | None, signed_on: str | None = None, **columns
) -> dict:
    columns = {
        "lead_status": "APPROVED",
        "contract": {"first_signed_on": signed_on},
        **columns,
    }
    return lead(lead_id, decided_at=decided_at, **columns)


@pytest.fixture
def funnel(warehouse) -> str:
    return warehouse(
        agencies=[{"agency_id": "T", "agency_name": "TEST AGENCY"}],
        leads=[
            lead(1, profile=None),
            lead(2, profile="CR"),
            approved_lead(3, "2026-02-01", "2026-03-01", first_decision="REJECTED"),
            approved_lead(4, "2026-01-31 23:59", "2026-03-01", agency_id="T"),
            lead(5, lead_status="REJECTED", origin_date="2026-01-31"),
            lead(6, project=None, asset_id="700000001"),
            lead(7, project="DIRECT"),
            lead(8, origin_date=None),
        ],
    )


def test_stages_are_counted_by_event_month(spark, funnel):
    assert collect_rows(leads.lead_stages_by_event(spark, funnel)) == [
        (JANUARY, "PARTNERS", 5, 4, 3, 3, 1, 0),
        (JANUARY, "unknown", 1, 1, 1, 0, 0, 0),
        (FEBRUARY, "PARTNERS", 0, 0, 0, 0, 1, 0),
        (MARCH, "PARTNERS", 0, 0, 0, 0, 0, 2),
    ]


def test_date_range_filters_by_event_or_cohort_date(spark, funnel):
    last_day = date(2026, 1, 31)
    events_df = leads.lead_stages_by_event(spark, funnel, start=last_day, end=last_day)
    assert collect_rows(events_df) == [(JANUARY, "PARTNERS", 1, 1, 1, 1, 1, 0)]
    cohorts_df = leads.lead_stages_by_cohort(spark, funnel, end=date(2026, 1, 30))
    assert collect_rows(cohorts_df)[0] == (JANUARY, "PARTNERS", 4, 3, 2, 2, 2, 2)


@pytest.mark.parametrize(
    "job",
    [
        leads.lead_stages_by_event,
        leads.lead_stages_by_cohort,
        leads.tier_conversion,
        leads.contract_ratio,
        leads.monthly_contract_ratio,
    ],
)
def test_excludes_test_agency_only_when_requested(spark, funnel, job):
    assert sum(row.contracts for row in job(spark, funnel).collect()) == 2
    assert (
        sum(
            row.contracts
            for row in job(spark, funnel, without_test_agency=True).collect()
        )
        == 1
    )


def test_contract_ratio_is_grouped_by_decision_month(spark, warehouse):
    source = warehouse(
        leads=[
            approved_lead(1, "2026-01-05", "2026-03-01"),
            *(approved_lead(n, "2026-01-31") for n in (2, 3, 4)),
            approved_lead(5, "2026-02-01"),
            approved_lead(6, None, "2026-01-20"),
            lead(7, lead_status="REJECTED", decided_at="2026-03-01"),
        ]
    )
    assert collect_rows(
        leads.monthly_contract_ratio(spark, source, as_of=date(2026, 2, 15))
    ) == [
        (JANUARY, 1, 3, 0, 0.25),
        (FEBRUARY, 0, 0, 1, None),
    ]


def test_tied_managers_have_same_rank(spark, warehouse):
    managers = {"A": "Ann", "B": "Bob", "C": "Cy", "nobody's": None}
    contract_agencies = ["A", "wrong A", "B", "B", "C", "nobody's", "T", "T", "T"]
    source = warehouse(
        agencies=[
            *(
                {"agency_id": agency, "account_manager": name}
                for agency, name in managers.items()
            ),
            {"agency_id": "wrong A", "correct_id": "A", "account_manager": "Cy"},
            {"agency_id": "T", "agency_name": "TEST AGENCY", "account_manager": "Cy"},
        ],
        leads=[
            *(
                approved_lead(n, None, "2026-02-03", agency_id=agency)
                for n, agency in enumerate(contract_agencies)
            ),
            lead(
                20, lead_status="REJECTED", finance_manager="Fay", agency_id="unknown"
            ),
            lead(21, lead_status="REJECTED", finance_manager="Fay", agency_id="T"),
            lead(22, finance_manager="Fay"),
        ],
    )
    assert collect_rows(leads.manager_leaderboards(spark, source)) == [
        ("account", FEBRUARY, "Ann", 2, 1),
        ("account", FEBRUARY, "Bob", 2, 1),
        ("account", FEBRUARY, "Cy", 1, 3),
        ("finance", JANUARY, "Fay", 1, 1),
    ]


@pytest.fixture
def onboarded(warehouse) -> str:
    def make_agency(agency_id: str, **ticket) -> dict:
        return {"agency_id": agency_id, "tickets": [{"opened": "1/2/2026", **ticket}]}

    training_fields = {"training_status": "TRAINING COMPLETED"}
    return warehouse(
        agencies=[
            make_agency(
                "A", data_end="3/1/2026", training_end="1/2/2026", **training_fields
            ),
            make_agency(
                "B",
                compliance_end="1/4/2026",
                training_end="11/2/2026",
                **training_fields
            ),
            make_agency(
                "C",
                contract_generated="1/5/2026",
                training_end="21/2/2026",
                **training_fields
            ),
            make_agency(
                "nan",
                contract_signed="1/6/2026",
                training_end="11/2/2026",
                **training_fields
            ),
            make_agency("D", data_end="4/1/2026", compliance_end="nan"),
            make_agency("E", opened="soon"),
            {"agency_id": "W", "ticket_waived": True},
        ],
        leads=[
            approved_lead(1, None, "2026-01-31"),
            *(
                approved_lead(n, None, "2026-03-01", agency_id=agency)
                for n, agency in enumerate("AABD", 2)
            ),
            approved_lead(6, None, "2026-03-01", lead_status="CANCELLED"),
        ],
    )


def test_cohort_matrix_includes_all_agencies_and_pre_cohort_contracts(spark, onboarded):
    assert collect_rows(agencies.agency_cohort_matrix(spark, onboarded)) == [
        (FEBRUARY, JANUARY, -1, 3, 1, 1),
        (FEBRUARY, MARCH, 1, 3, 2, 3),
    ]


def test_onboarding_milestones_are_counted_independently(spark, onboarded):
    funnel_df = agencies.onboarding_funnel(spark, onboarded)
    assert collect_by_key(funnel_df, "month_start", *funnel_df.columns[1:]) == {
        date(2025, 3, 1): (1, 1, 1, 0, 0, 0, 0, None),
        JANUARY: (5, 2, 1, 1, 1, 4, 3, (30 + 40 + 50 + 40) / 4),
    }
