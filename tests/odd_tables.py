"""Small input tables with edge cases and skewed keys. All names, notes and malformed lines are synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from tests.support import column_types

HOT_NAME = "待补充"
HOT_SUPPLIER = 7
HOT_ACCOUNT = 1003

_END = datetime(2019, 12, 31)
_EDGE_CASE_NAMES = [
    "",
    " ",
    "Acme",
    "acme",
    "Acme ",
    "Acme\N{IDEOGRAPHIC SPACE}",
    'A "B", Ltd.',
    "two\nlines",
]
_EDGE_CASE_NAMES += [
    "caf\N{LATIN SMALL LETTER E WITH ACUTE}",
    "cafe\N{COMBINING ACUTE ACCENT}",
]
_PROVINCES = [
    "上海市",
    "江苏省",
    "浙江省",
    "安徽省",
    "上海",
    "江苏省 ",
    "广东省",
    "",
    None,
]
_INVALID_TIMESTAMPS = [
    None,
    "",
    "0000-00-00 00:00:00",
    "2019-03-00 00:00:00",
    "2019-02-30 10:00:00",
    "2019-03-01",
    "2019-3-1 1:02:03",
    "2019-03-01T10:00:00",
    " 2019-03-01 10:00:00",
    "2019-03-01 10:00:00\n",
    "2019-03-01 24:00:00",
]
_BOUNDARY_DAYS = [-1, 0, 7, 8, 25, 26, 35, 36, 55, 56, 65, 66, 91, 92, 182, 183]
_NOTES = [None, "", "call back", 'said "no", twice', "line one\r\nline two", "x" * 5000]

# Field values for applicant CSV lines, some of them deliberately malformed.
_NUMBER_FIELDS = [
    "7",
    "0.25",
    "-0.01",
    "1e+05",
    "7.5E-05",
    '"4200"',
    "NA",
    '"NA"',
    "",
    '""',
]
_INVALID_FIELDS = [
    "forty",
    "３５",
    " 1",
    "1 ",
    "+1",
    ".5",
    "5.",
    "1e999",
    "NaN",
    "1d",
    '"5,400"',
    '4"2',
    '"4"2',
    '"4',
    "1\n",
]
_TEXT_FIELDS = [
    "own",
    "rent",
    "RENT",
    "boat",
    "yurt",
    " ",
    "NA",
    "",
    '"sales, field"',
    '"a ""b"""',
    '""""',
    "é" * 9000,
]


def generate_edge_case_tables(seed: int = 5) -> dict[str, list[dict]]:
    """Generate rows for every input table. A hot name, account or supplier key covers about a third of the rows."""
    generator = _RowGenerator(seed)
    return {
        "supplier_registry": [generator.supplier(row_id) for row_id in range(1, 421)],
        "supplier_metrics": [
            generator.metrics(row_id) for row_id in range(1, 431) if row_id % 23
        ],
        "user_accounts": [
            {"id": row_id, "company_id": generator.supplier_id()}
            for row_id in range(1000, 1400)
        ],
        "operator_log": generator.with_repeats(
            [generator.click(row_id) for row_id in range(1500)]
        ),
        "bid_tenders": [generator.bid(row_id) for row_id in range(700)],
        "name_lists": generator.with_repeats(
            [generator.list_line() for _ in range(600)]
        ),
        "campaign_leads": [generator.lead(row_id) for row_id in range(2400)],
        "campaign_conversions": generator.with_repeats(
            [generator.conversion() for _ in range(500)]
        ),
        "call_outcomes": generator.with_repeats(
            [generator.call(row_id) for row_id in range(600)]
        ),
        "member_id_sheet": [generator.sheet_line(row_id) for row_id in range(40)],
        "credit_borrowers": [generator.borrower(row_id) for row_id in range(700)],
        "credit_file_lines": [generator.credit_line(row_id) for row_id in range(600)],
    }


class _RowGenerator(random.Random):
    def maybe(self, value, null_rate: float = 0.05):
        return None if self.random() < null_rate else value

    def skewed(self, hot_value, other_value):
        return hot_value if self.random() < 1 / 3 else self.maybe(other_value)

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        return rows + self.choices(rows, k=len(rows) // 5) + [rows[0]] * 30

    def name(self) -> str | None:
        is_edge_case = self.random() < 0.05
        return self.skewed(
            HOT_NAME,
            (
                self.choice(_EDGE_CASE_NAMES)
                if is_edge_case
                else f"firm {self.randrange(400)}"
            ),
        )

    def supplier_id(self) -> int | None:
        return self.skewed(HOT_SUPPLIER, self.randrange(1, 450))

    def time(self, day_offsets: list[int]) -> datetime:
        return _END - timedelta(
            days=self.choice(day_offsets), seconds=self.choice([0, 0, 1, -1, 43_200])
        )

    def registration_time(self, day_offsets: list[int]) -> str | None:
        return (
            self.choice(_INVALID_TIMESTAMPS)
            if self.random() < 0.2
            else str(self.time(day_offsets))
        )

    def supplier(self, supplier_id: int) -> dict:
        day_offsets = self.choice(
            [_BOUNDARY_DAYS, [self.randrange(200, 1900)], [self.randrange(200, 1900)]]
        )
        return {
            "id": supplier_id,
            "name": self.name(),
            "province": self.choice(_PROVINCES),
            "type": self.maybe(self.choice([0, 1, 2, 3, 4]), 0.02),
            "fund": self.maybe(
                self.choice([0, 1000, 1000.5, 10_000, 100_000, 500_000, 500_001, 3e9]),
                0.02,
            ),
            "state": self.maybe(self.choice([2] * 12 + [0, 3])),
            "is_mvp": self.maybe(int(self.random() < 0.04)),
            "vip_level": self.maybe(self.randrange(4)),
            "regchecktime": self.registration_time(day_offsets),
            "createtime": self.registration_time(day_offsets),
        }

    def metrics(self, supplier_id: int) -> dict:
        def generate_metric(column: str, dtype: str) -> float:
            if dtype == "double":
                return self.choice(
                    [0, self.uniform(0, 1 if column == "contract_rate" else 5)]
                )
            return self.choice(
                [0, self.randrange(3 if column.startswith("semester") else 60), 1]
            )

        null_rate = 1 if supplier_id % 97 == 0 else 0.005
        columns = column_types("supplier_metrics").items()
        return {
            name: self.maybe(generate_metric(name, dtype), null_rate)
            for name, dtype in columns
        } | {"supplier_id": supplier_id}

    def click(self, log_id: int) -> dict:
        return {
            "log_id": log_id,
            "user_id": self.skewed(HOT_ACCOUNT, self.randrange(1000, 1420)),
            "operator_type": self.maybe(self.randrange(-1, 12)),
            "operate_time": self.maybe(self.time([0, 1, 2, 58, 170])),
        }

    def bid(self, tender_id: int) -> dict:
        return {
            "tender_id": tender_id,
            "supplier_id": self.supplier_id(),
            "tendertime": self.maybe(self.time([0, 30, 183, 364, 500])),
            "iswin": self.choice([0, 0, 1, 2, None]),
        }

    def list_line(self) -> dict:
        list_names = ["paid", "paid_latest", "refused"] * 4 + [
            "other",
            "other",
            "Paid",
            "",
            "a/b 名单",
        ]
        return {
            "list_name": self.choice(list_names),
            "name": self.name(),
            "note": self.choice(_NOTES),
        }

    def lead(self, lead_id: int) -> dict:
        return {
            "lead_id": lead_id,
            "campaign": 12 if lead_id == 0 else self.choice([1, 2, 2, 2, 2, 3, 4, 7]),
            "name": None if lead_id == 0 else self.name(),
            "province": self.choice(_PROVINCES),
            "probability": self.skewed(
                1.0, self.choice([0.0, 0.4, 0.5, 1.5, -0.1, *[self.random()] * 9])
            ),
        }

    def conversion(self) -> dict:
        opened_at = self.time([0, 3, 20, 60]) - timedelta(
            microseconds=self.randrange(2)
        )
        return {
            "campaign": self.choice([0, 2, 3, 4, 5, 8]),
            "name": self.name(),
            "opened_at": self.maybe(opened_at),
        }

    def call(self, call_id: int) -> dict:
        return {
            "call_id": call_id,
            "campaign": self.randrange(1, 4),
            "name": self.name(),
            "called_at": self.maybe(self.time([1, 2]), 0.3),
            "intent": self.choice([0, 0, 1, 1, 2, 2, 9, None]),
            "remarks": self.choice(_NOTES),
        }

    def sheet_line(self, line_no: int) -> dict:
        return {"line_no": line_no} | {
            f"id_{column}": self.supplier_id() for column in range(1, 5)
        }

    def borrower(self, row_id: int) -> dict:
        risk = self.random()
        predictors = {
            "utilization": round(risk + self.random(), 2),
            "age": self.choice([0, 99, self.randrange(18, 80)]),
            "late_payments": int(risk * self.randrange(4)),
            "debt_ratio": self.choice([0.0, -0.0, 1e9, self.random()]),
            "monthly_income": self.lognormvariate(8, 1),
            "open_lines": self.randrange(3),
            "dependents": 2,
            "guarantees": int(self.random() < 0.02),
            "housing": self.choices(
                ["own", "rent", "", "～", "\U0001f3e0", "RENT", "boat"],
                [9] * 5 + [1, 1],
            )[0],
            "occupation": self.choice(
                ["clerk", "sales, field", f"job {self.randrange(200)}"]
            ),
        }
        target = self.choice([int(self.random() < risk * 0.7)] * 20 + [2, None])
        return {"row_id": row_id, "target": target} | {
            key: self.maybe(value, 0.01) for key, value in predictors.items()
        }

    def credit_line(self, line_id: int) -> dict:
        fields = [
            self.choice(
                [str(line_id)] * 20
                + ["007", '"12"', "9" * 18, "9" * 19, "-1", "NA", "", "1.0"]
            ),
            self.choice(["0", "1", '"1"', "", "NA"] * 5 + ["2", "1.0", "01"]),
            *(
                self.choice(_INVALID_FIELDS if self.random() < 0.03 else _NUMBER_FIELDS)
                for _ in range(8)
            ),
            *self.choices(
                [*_TEXT_FIELDS, '"' + 'a,""' * 9000 + '"'],
                k=self.choice([2] * 20 + [0, 1, 3]),
            ),
        ]
        line = self.choice(
            [",".join(fields)] * 30 + ["", " ", "row_id,target", "row_id"]
        )
        return {
            "line_id": line_id,
            "file_name": f"file_{line_id // 200}.csv",
            "raw_line": line,
        }
