"""Small, seeded raw tables that cover edge cases. All data is synthetic.

IDs, amounts and timestamps have low cardinality, so ties, duplicates, nulls and hot keys are
common. Timestamps fall exactly on the boundaries that the jobs use.
"""

import datetime
import random
from collections.abc import Callable
from pathlib import Path

from tallyhouse import schemas
from tests.support import write_table

UNPARSEABLE_VALUES = (None, "", "nan", "12f", "1e30", "٣")
DELIVERY_DAYS = (datetime.date(2024, 1, 8), datetime.date(2024, 1, 15))

_DAY_OFFSETS = (0, 0, 0, 1, 6, 7, 29, 30, 31, 60, 61, 90, 91, 92, 365, 366, 400)
_SECOND_OFFSETS = (
    0,
    0,
    1,
    299,
    300,
    301,
    1800,
    1801,
    3599,
    3600,
    3601,
    5400,
    7200,
    86399,
)
_AMOUNTS = (
    "$10.00",
    "$10.00",
    "$20",
    "$30",
    "$-10.00",
    "-$20",
    "0",
    "1.005",
    "($5)",
    None,
)
_ERRORS = ("nan", " ", "Bad PIN", "Late, Bad PIN,,Late")


class _RowGenerator(random.Random):
    def pick(self, *values):
        return self.choice(values)

    def id_text(self, max_id: int) -> str | None:
        if self.random() < 0.05:
            return self.choice(UNPARSEABLE_VALUES)
        number = 1 if self.random() < 1 / 3 else self.randint(-1, max_id)
        return self.pick("{}", "{}", "{}", "{}.0", " {}\xa0", "{}0e-1", "{}.5").format(
            number
        )

    def moment_text(self) -> str | None:
        # The base timestamp falls in New York's daylight saving time gap.
        timestamp = datetime.datetime(2022, 3, 13, 2) + datetime.timedelta(
            days=self.choice(_DAY_OFFSETS), seconds=self.choice(_SECOND_OFFSETS)
        )
        fmt = self.choices(
            ["%Y-%m-%d %H:%M:%S", " %Y-%m-%dT%H:%M", "%m/%d/%Y"], [8, 1, 1]
        )[0]
        return (
            timestamp.strftime(fmt)
            if self.random() > 0.05
            else self.pick(None, "2022-02-30")
        )

    def transaction(self) -> dict:
        rare_amount = f"${self.lognormvariate(4, 2):,.2f}"
        return dict(
            id=self.id_text(1500),
            date=self.moment_text(),
            client_id=self.id_text(25),
            card_id=self.id_text(12),
            amount=rare_amount if self.random() < 0.15 else self.choice(_AMOUNTS),
            use_chip=self.pick(
                "Chip Transaction", " Online Transaction\t", "swipe", "", None
            ),
            merchant_id=self.id_text(16),
            merchant_city=self.pick(
                "Ash County", "ash", "o'brú-on-sel", "Countyline", "", None
            ),
            merchant_state=self.pick(
                "NY", " ny", "TX", "PR", "côte d'or", "Unknown", None
            ),
            zip=self.pick("501.0", "501.0 ", "", None),
            mcc=self.id_text(6),
            errors=self.choice(_ERRORS) if self.random() < 0.2 else None,
        )

    def card(self) -> dict:
        return dict(
            id=self.id_text(40),
            client_id=self.id_text(45),
            card_brand=self.pick("V!SA", "master-card", "master_card", None),
            card_type=self.pick(
                "credit_card", "Credit", "Debit (Prepaid)", "debti", None
            ),
            card_number=self.pick(
                f"99000{self.randint(10, 25)}.0", "990001", "123", " ", None
            ),
            expires=self.pick(
                "Apr-22", " Apr-22", "05/2022", "13/2021", "Jan-69", None
            ),
            has_chip=self.pick("YES", "y", None),
            credit_limit=self.pick(
                "$25", "0.1K", "-5k", "-500", "0", "ten thousand", None
            ),
            acct_open_date=self.pick(
                "Sep-98", "MAY 03 2022", "Feb 30 2022", "09/2002", None
            ),
            card_on_dark_web=self.pick(" yes", "NO", "No", "y", None),
            issuer_bank_name=self.pick("pnc bk", "No", "Acme", None),
            issuer_bank_state=self.pick("TX", "Chase Bk", "Wells Fargo", None),
            issuer_bank_type=self.pick("International", "online only", None),
            issuer_risk_rating=self.pick("Low Risk", "MED", "med risk", None),
        )

    def user(self) -> dict:
        record = dict(
            id=self.id_text(40), gender=self.pick("FEMALE", " female", "m", None)
        )
        if self.random() < 0.3:
            return record
        street = self.pick("{} Elm Way", " {}\xa0 ELM way").format(self.randint(1, 20))
        return record | dict(
            current_age=self.pick("40", "40.5", None),
            address=self.pick(street, street, " ", None),
            latitude=self.pick("34.15", "5f", "1e999", None),
            per_capita_income=self.pick("45.5K", "k5", "unknown", None),
            yearly_income=self.pick(
                f"${self.randint(20, 99)},500", "1.234567k", "-500", None
            ),
            total_debt=f"${self.randint(0, 9000)}",
            credit_score=str(self.randint(500, 800)),
            num_credit_cards=self.pick("1", "2.0", "5", None),
            employment_status=self.pick("Empl0yed", "Ret.", "3", None),
            education_level=self.pick(
                "3,Retired, Masters", "HIGH  SCHOOL", "master,", None
            ),
        )

    def category(self) -> dict:
        return dict(
            code=self.pick("{}", '"{}"', "MCC {}", "mcc{}").format(self.randint(0, 4)),
            description=self.pick('"toy shops"', " TOY SHOPS", "men's wear", None),
            notes=self.pick("", None, "N/A"),
            updated_by=self.pick(" Desk", None),
        )

    def review(self) -> dict:
        return dict(
            transaction_id=self.id_text(1500),
            is_fraud=self.pick(True, False, False, None),
        )

    def deliveries(self, make_row: Callable[[], dict], count: int) -> list[dict]:
        return [
            make_row() | {"delivered_on": self.choice(DELIVERY_DAYS)}
            for _ in range(count)
        ]


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> None:
    gen = _RowGenerator(seed)
    transactions = [gen.transaction() for _ in range(3000)]

    def make_update_row() -> dict:
        return gen.pick(gen.transaction(), gen.choice(transactions) | {"amount": "7"})

    def make_onboarding_row() -> dict:
        return make_update_row() | gen.pick(
            {}, {"merchant_id": str(gen.randint(20, 25))}
        )

    tables = {
        schemas.RAW_TRANSACTIONS: transactions + transactions[:50],
        schemas.RAW_CARDS: [gen.card() for _ in range(90)],
        schemas.RAW_USERS: [gen.user() for _ in range(90)],
        schemas.RAW_MCC: [gen.category() for _ in range(25)],
        schemas.TRANSACTION_UPDATES: gen.deliveries(make_update_row, 300),
        schemas.CARD_UPDATES: gen.deliveries(gen.card, 60),
        schemas.USER_UPDATES: gen.deliveries(gen.user, 90),
        schemas.FRAUD_REVIEWS: [gen.review() for _ in range(800)],
        schemas.TRANSACTION_ONBOARDING: gen.deliveries(make_onboarding_row, 60),
    }
    for spec, rows in tables.items():
        write_table(data_dir, spec, rows)


def write_empty_tables(data_dir: Path) -> None:
    update_specs = (
        schemas.TRANSACTION_UPDATES,
        schemas.CARD_UPDATES,
        schemas.USER_UPDATES,
    )
    other_specs = (schemas.TRANSACTION_ONBOARDING, schemas.FRAUD_REVIEWS)
    for spec in (*schemas.RAW_TABLES, *update_specs, *other_specs):
        write_table(data_dir, spec, [])
