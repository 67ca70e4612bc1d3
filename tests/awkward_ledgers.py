"""Test ledgers with a high rate of edge cases. All names and amounts are synthetic."""

import datetime as dt
import random
from decimal import Decimal

START_DATE = dt.date(2024, 7, 1)
DATE_RANGE_DAYS = 330
DAYS_TO_PAY = [-2, 9, 9, 30, 60, 61]

CENT = Decimal("0.01")
FLAT_FEE = Decimal("250.00")
EDGE_CASE_NAMES = [
    'A "B", Ltd',
    "Back\\slash",
    " padded ",
    "Caf\u00e9",
    "Cafe\u0301",
    "\U0001f600",
    None,
]


def generate_edge_case_ledgers(seed: int = 5) -> dict[str, list[dict]]:
    """Generate skewed ledgers where a third of the rows share a customer, vendor, invoice ID or amount."""
    rng = random.Random(seed)
    customers = _generate_customers(rng)
    invoices = _invoices(rng, [row["customer_id"] for row in customers])
    return {
        "customers": customers,
        "invoices": invoices,
        "payments": _generate_payments(rng, invoices),
        "adjustments": _generate_adjustments(rng, invoices),
        "expenses": _generate_expenses(rng),
        "budgets": _generate_budgets(rng),
    }


def _add_days(date: dt.date, days: int | None) -> dt.date | None:
    return None if days is None else date + dt.timedelta(days)


def _amount(rng: random.Random) -> Decimal | None:
    typical_amount = round(rng.lognormvariate(9, 1.2)) * CENT
    return rng.choices(
        [typical_amount, FLAT_FEE, CENT, 0, -typical_amount, None], [55, 33, 3, 3, 3, 3]
    )[0]


def _generate_customers(rng: random.Random) -> list[dict]:
    return [
        {
            "customer_id": f"C{i}",
            "company_name": rng.choice(EDGE_CASE_NAMES),
            "industry": rng.choice(["Retail", "retail", " Retail", "Mining", None]),
            "region": rng.choice(["North", "South", "all", None]),
            "customer_size": rng.choice(["SMB", "Enterprise", "Enterprise", None]),
            "signup_date": _add_days(
                START_DATE, rng.choice([-900, -30, 100, 400, None])
            ),
            "credit_rating": rng.choice(["A", "B", "D", None]),
            "payment_terms_days": rng.choice([15, 30, 30, 60, None]),
        }
        for i in range(1, 31)
    ]


def _invoices(rng: random.Random, customer_ids: list[str]) -> list[dict]:
    invoice_ids = [f"I{i}" for i in range(500)]
    invoice_ids += ["I7"] * 250 + rng.choices(invoice_ids, k=60) + ["i7", "I7 ", ""]
    rows = []
    for invoice_id, source_seq in zip(
        invoice_ids, rng.sample(range(-50, 5000), len(invoice_ids))
    ):
        invoice_date = _add_days(START_DATE, rng.randrange(0, DATE_RANGE_DAYS, 3))
        customer_id_choices = [rng.choice(customer_ids), "C1", "c1", "", None]
        rows.append(
            {
                "source_seq": source_seq,
                "invoice_id": invoice_id,
                "customer_id": rng.choices(customer_id_choices, [58, 33, 3, 3, 3])[0],
                "invoice_date": invoice_date,
                "due_date": _add_days(
                    invoice_date, rng.choice([30, 30, 30, 30, 15, 0, -5, None])
                ),
                "tax_amount": rng.choice([0, 12.5, None]),
                "invoice_amount": _amount(rng),
            }
        )
    rng.shuffle(rows)
    return rows


def _generate_payments(rng: random.Random, invoices: list[dict]) -> list[dict]:
    rows = []
    for i, invoice in enumerate(rng.sample(invoices, len(invoices) * 9 // 10)):
        amount_due = invoice["invoice_amount"] or FLAT_FEE
        invoice_id_choices = [invoice["invoice_id"], "ON-ACCOUNT", None]
        amounts = [amount_due] * 12 + [
            amount_due - CENT,
            amount_due + CENT,
            amount_due - 2 * CENT,
            40,
            0,
            -amount_due,
            None,
        ]
        rows.append(
            {
                "payment_id": f"P{i}",
                "invoice_id": rng.choices(invoice_id_choices, [9, 1, 1])[0],
                "customer_id": rng.choice([invoice["customer_id"]] * 5 + ["C2", None]),
                "payment_date": _add_days(
                    invoice["invoice_date"], rng.choice(DAYS_TO_PAY)
                ),
                "payment_amount": rng.choice(amounts),
            }
        )
    return rows + rng.choices(rows, k=25)


def _generate_adjustments(rng: random.Random, invoices: list[dict]) -> list[dict]:
    rows = [
        {
            "adjustment_id": f"A{i}",
            "invoice_id": rng.choice([invoice["invoice_id"]] * 8 + ["unknown", None]),
            "adjustment_date": _add_days(
                invoice["invoice_date"], rng.randrange(-40, 120)
            ),
            "adjustment_amount": rng.choice([-10, 5, -FLAT_FEE, CENT, None]),
            "reason": rng.choice([*EDGE_CASE_NAMES, "two\nlines"]),
        }
        for i, invoice in enumerate(rng.choices(invoices, k=120))
    ]
    return rows + rng.choices(rows, k=5)


def _generate_expenses(rng: random.Random) -> list[dict]:
    rows = [
        {
            "department": rng.choice(
                ["Sales", "Sales", "sales", "Plant", "Café", None]
            ),
            "vendor": rng.choice(
                ["Hot"] * 4 + [*EDGE_CASE_NAMES, f"Rare {rng.randrange(60)}"]
            ),
            "expense_category": rng.choice(["Office", "Travel", "Tools", None]),
            "expense_date": _add_days(START_DATE, rng.randrange(DATE_RANGE_DAYS)),
            "amount": _amount(rng),
        }
        for _ in range(700)
    ]
    return rows + [
        {"department": "Closed", "expense_date": START_DATE, "amount": None},
        {
            "department": "New",
            "expense_date": _add_days(START_DATE, DATE_RANGE_DAYS + 90),
            "amount": 9_999_999.99,
        },
        {"vendor": "Flat", "expense_date": START_DATE, "amount": FLAT_FEE},
        {"vendor": "Flat", "expense_date": START_DATE, "amount": FLAT_FEE},
        {"vendor": "Flat", "expense_date": START_DATE, "amount": 4 * FLAT_FEE},
    ]


def _generate_budgets(rng: random.Random) -> list[dict]:
    months = sorted(
        {_add_days(START_DATE, days).replace(day=1) for days in range(DATE_RANGE_DAYS)}
    )
    rows = [
        {
            "department": department,
            "month": month,
            "budget_amount": rng.choice([900, 2000, 2000, 6000, 0, CENT, None]),
        }
        for department in ("Sales", "Plant", "Café", "Idle")
        for month in rng.sample(months, len(months) - 2)
    ]
    return rows + [{"department": "sales", "month": "2024-08-15"}]
