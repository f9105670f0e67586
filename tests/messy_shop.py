"""Generate a small random shop dataset with far more dirty data than a real one. All data, including PII, is synthetic.

Values are sampled from small pools to produce id collisions, conflicting cancellations, tied amounts and nulls in
every column.
"""

import json
import random

from orderledger.settings import BUCKETS
from orderledger.sinks.publish import MARTS
from tests.shop import (
    export,
    make_sheet_rows,
    make_shop_file_rows,
    build_workbook,
    write_shop,
)

NBSP = "\N{NO-BREAK SPACE}"
ZWSP = "\N{ZERO WIDTH SPACE}"
BLANKS = [None, None, "", " ", "-", " N/A ", "na", "NONE", f"{NBSP}\t"]
NUMBERS = [
    "100",
    "100",
    "250.50",
    "1,345",
    "฿ 99.99",
    "$0.125",
    "1.015",
    "0",
    "-40",
    "33.33",
    "+7",
    "1 000",
    "2.",
    "x",
    "1e3",
    "๑๒",
]
QUANTITIES = ["1", "1", "2", "3", "0", "-1", "0.5", "1.5", "2.5", "two"]
TIMES = [
    *(
        "2026-05-30",
        "2026-05-31 00:30:59",
        "2026-6-1T23:05+07:00",
        "01/06/2569 0:59",
        "2/6/2026",
        " 46173 ",
        "2026-09-18 09:00",
    ),
    *(
        "29/02/2567",
        "29/02/2568",
        "31/04/2026",
        "2026-06-01 24:00",
        "2026-06-01 9:7",
        "20000",
        "0000-01-01",
        "soon",
    ),
]
PHONES = [
    *(
        "0812345678",
        "081-234-5678",
        "+66 81 234 5678",
        "0066899999999",
        "812345678",
        "021234567",
        "66212345678",
    ),
    *("081***5678", "tel 9 0899999999 1", "123", "0816681234"),
]
NAMES = [
    "Ada Quill",
    f"ADA {ZWSP}quill",
    "Éva Noor",
    "éva noor",
    "Bo",
    "A***l",
    "Deleted User",
    "Kite Vale",
    " Ada Quill ",
    "สมใจ ใจดี",
]
ADDRESSES = [
    *(
        "1/2 ซ.ริน อ.ลา จ.รินนาบุรีใหม่ 15110",
        "9/9 มวง. 10100 โทร +66 89\N{EN DASH}999\N{EN DASH}9999",
        "รินนาบุรี15110 02.123.4567",
    ),
    *(
        "no 123456 _10100 \N{MATHEMATICAL BOLD CAPITAL A}10200 \N{GRINNING FACE}10300",
        "1******0",
        "101000812345678 Long Lane, Old Town",
    ),
]
STAFF = [
    "mémo",
    "MÉMO",
    "KITE",
    f"Kite{NBSP}Vale",
    "Kite Vale",
    "o'neil",
    "Marketplace",
    "Stranger",
    "\N{KELVIN SIGN}ite",
]
INTROS = [
    "Facebook : Garden, COD",
    "facebook : Shop, transfer",
    "LINE",
    "line : shop, ปลายทาง",
    "Call, COD",
    "Shopee",
    "Lazada",
    "Fair",
]
SKUS = ["TEA-1", "tea-1", "BALM-1", "BALM-1", "SOAP-1", "SHIP", "ß-9"]
PRODUCTS = [
    "Green TEA",
    "(promo) Lip Balm",
    "(only)",
    "duo set tea",
    "ค่าส่ง",
    "Bill Discount",
    "ชาเขียว",
    "x (A+B)",
    "Mystery",
]
STATUSES = [
    "new",
    "New",
    "Delivered",
    "delivered",
    "shipped",
    "On hold",
    "on  hold",
    "Cancelled",
    "Returned",
    "lost",
    "not lost",
    "refused",
]
DAYS = [
    "2026-05-30",
    "2026-05-31",
    "2026-06-01",
    "2026-06-02",
    "2026-06-21",
    "2026-06-22",
    "2026-07-01",
    "2026-09-18",
    "2026-09-20",
]
AMOUNTS = [100, 100, 100, 100.5, 101.5, 102, 250, 250, 33.33, 0, 0, -40, 1345.01]
PROMOS = [
    "Tea 2 PCS, Balm",
    "ชา3กล่อง\n2 x balm 0",
    " , \n",
    "tea 30 g 4",
    "5",
    "tea 1234567890",
    "tea,-,na",
    "balm 007",
]
DELIVERIES = [
    "\n Ada Quill Tel. 081 234 5678\r\n1/2 Lane",
    "สมใจ โทร 089***9999",
    "12/3 Lane 10100",
    "tel 021234567",
    "DELETED 5",
    "Hotel",
]


class MessyShopGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.numbers = [str(number) for number in range(1, 46)]
        self.ids = [
            f"{prefix}-{number}"
            for prefix in ("PK", "MKP", "MC", "GS")
            for number in self.numbers
        ]
        self.ids += [
            f"OLD-2026060{day}-{number:02d}"
            for day in (1, 2)
            for number in range(1, 15)
        ]

    def pick(self, pool, missing_rate=0.12, missing_values=(None, "")):
        return self.random.choice(
            missing_values if self.random.random() < missing_rate else pool
        )

    def value(self, pool, missing_rate=0.1):
        return self.pick(pool, missing_rate, [None])

    def cell(self, pool, missing_rate=0.2):
        return self.pick(pool, missing_rate, BLANKS)

    def cells(self, **pools):
        return {name: self.cell(pool) for name, pool in pools.items()}

    def some(self, factory, max_count):
        return [factory() for _ in range(self.random.randint(0, max_count))]

    def chat_row(self):
        row = self.cells(
            status=STATUSES,
            staff=STAFF,
            recipient=NAMES,
            phone=PHONES,
            address=ADDRESSES,
            qty=QUANTITIES,
        )
        row |= self.cells(
            sku=SKUS,
            product=PRODUCTS,
            source=["Facebook / Garden", "facebook/a / b", "Shopee", " LINE ", "/"],
        )
        row |= {
            name: self.cell(NUMBERS, 0.45)
            for name in (
                "total",
                "list_value",
                "net",
                "cod",
                "discount",
                "price",
                "unit_price",
            )
        }
        row |= self.cells(
            confirmed_date=TIMES,
            created_date=TIMES,
            confirmed_time=["0:15", "23:08", "x"],
            created_time=["9:00"],
        )
        return row | {
            "order_no": self.cell(self.numbers, 0.5),
            "province": self.cell(["วีเคนคร"], 0.6),
            "postcode": self.cell(["10100"], 0.6),
        }

    def warehouse_rows(self):
        header = {
            name: self.cell(TIMES)
            for name in "created_at paid_at instructed_at shipped_at delivered_at updated_at".split()
        }
        header |= {
            name: self.cell(STATUSES, 0.5)
            for name in ("order_status", "mkp_status", "shipment_status")
        }
        header |= self.cells(
            total_price=NUMBERS,
            ship_name=NAMES,
            ship_phone=PHONES,
            ship_address=ADDRESSES,
            tracking_no=["T1", "T2", "T3"],
        )
        header |= self.cells(
            order_no=self.numbers,
            channel_name=[
                "Shop - Shopee",
                f"Tik{NBSP}Tok",
                "Shop - Facebook",
                "Shop - Fair",
            ],
        )
        header |= {
            "shop_no": self.cell(
                [*self.numbers[:9], "PK-1", "pk-2", "PK-3", "PK-44", "PK-99"], 0.4
            ),
            "chan_no": self.cell(self.numbers, 0.5),
        }
        lines = [
            self.cells(
                shop_sku=SKUS,
                warehouse_sku=SKUS,
                product=PRODUCTS,
                qty=QUANTITIES,
                unit_price=NUMBERS,
            )
            for _ in range(3)
        ]
        return [header | line for line in lines[: self.random.randint(1, 3)]]

    def sheet(self, max_rows, preamble=(), **pools):
        """Build a sheet with title rows, a shuffled header with a duplicate field, ragged rows and a repeated header."""
        fields = self.random.sample(
            [*pools, self.random.choice(list(pools)), None], len(pools) + 2
        )
        header = [
            field
            and self.random.choice([str.upper, str.title])(field.replace("_", "  "))
            for field in fields
        ]
        rows = self.some(
            lambda: [self.cell(pools.get(field, ["note"]), 0.15) for field in fields][
                : self.pick([None], 0.1, [0, 3])
            ],
            max_rows,
        )
        return [
            ["Title"],
            *preamble,
            *self.some(list, self.pick([2], 0.1, [20])),
            header,
            *rows,
            header,
        ]

    def report(self):
        def make_daily_row():
            return [self.cell(TIMES), *(self.cell(NUMBERS, 0.4) for _ in range(21))][
                : self.pick([None], 0.2, [5, 14])
            ]

        return [
            ["Report Date", "Total", "Upsell", "Returns"],
            *self.some(make_daily_row, 10),
        ]

    def traffic(self):
        days = self.random.sample(
            [
                "2026-05-30",
                "31/5/2569",
                "2026-06-01",
                "2026-06-02",
                "2026-06-21",
                "2026-06-22",
                "total",
            ],
            3,
        )
        pages = ["Shop", "Garden", "Instagram", "LINE shop"]
        preamble = self.some(
            lambda: [
                " pages: "
                + ", ".join(self.random.sample(pages, self.random.randint(1, 2)))
            ],
            2,
        )
        sheets = {
            "days": self.sheet(
                5,
                preamble,
                day=days,
                new_cust=NUMBERS,
                orders=QUANTITIES,
                chat_new=QUANTITIES,
            )
        }
        return sheets | self.pick(
            [{}],
            0.3,
            [
                {
                    "pages": self.sheet(
                        3,
                        page=pages,
                        new_cust=NUMBERS,
                        orders=QUANTITIES,
                        phone_new=QUANTITIES,
                    )
                }
            ],
        )

    def workbooks(self):
        contact_pools = {
            "staff": STAFF,
            "name": NAMES,
            "address": ADDRESSES,
            "phone": PHONES,
        }
        item_pools = {"sku": SKUS, "product": PRODUCTS, "qty": QUANTITIES}
        for _ in range(4):
            amount_pools = dict.fromkeys(
                ["pre_tax", "grand_total", "order_total", "unit_price", "line_total"],
                [*NUMBERS, *BLANKS],
            )
            order_pools = {
                "order_no": self.numbers[:16],
                "customer_no": ["C1"],
                "status": STATUSES,
                "order_date": TIMES,
                "paid_date": TIMES,
            }
            yield (
                "legacy.xlsx",
                {
                    name: self.sheet(
                        25,
                        **order_pools,
                        channel=INTROS,
                        **amount_pools,
                        **contact_pools,
                        **item_pools,
                    )
                    for name in "ab"
                },
            )
            lead_ids = self.random.sample(self.ids, 8)
            lead_pools = {
                "purchase_date": TIMES,
                "created_at": TIMES,
                "source": ["crm", "day_sheet"],
                "intro": INTROS,
            }
            yield "leads.xlsx", {
                "leads": self.sheet(
                    14,
                    lead_id=lead_ids,
                    lead_value=NUMBERS,
                    orig_value=NUMBERS,
                    **lead_pools,
                    **contact_pools,
                ),
                "lines": self.sheet(
                    20,
                    lead_id=lead_ids,
                    line_value=NUMBERS,
                    orig_value=NUMBERS,
                    **item_pools,
                ),
            }
            yield (
                "cancel.xlsx",
                {
                    "list": self.sheet(
                        12,
                        order_id=self.ids[:12],
                        order_date=TIMES,
                        amount=NUMBERS,
                        name=NAMES,
                        phone=PHONES,
                    )
                },
            )
            yield "report.xlsx", {"one": self.report(), "two": self.report()}
        for name in (
            "มิถุนายน 2569.xlsx",
            "2026 JUNE.xlsx",
            "june 2020 2569.xlsx",
            "may 2026.xlsx",
            "june.xlsx",
            "2026.xlsx",
        ):
            day_sheet_pools = {
                "promo": [*PROMOS, *BLANKS[:3]],
                "product": PROMOS,
                "sale": NUMBERS,
                "delivery_text": DELIVERIES,
                "social_name": NAMES,
            }
            tabs = self.random.sample(["1", " 01 (fair)", "2", "31", "Template"], 3)
            yield name, {
                tab: self.sheet(
                    12, qty=QUANTITIES, staff=STAFF, channel=INTROS, **day_sheet_pools
                )
                for tab in tabs
            }
        for _ in range(24):
            yield f"traffic {self.random.randint(1, 5)}.xlsx", self.traffic()
        yield "rota.xlsx", {"rota": self.sheet(3, staff=STAFF)}

    def order(self, order_id):
        def make_external_id():
            return self.value(
                [
                    {
                        "system": self.pick(
                            ["shopee", "lazada", "warehouse", "shop_order_no", "chat"]
                        ),
                        "external_id": self.pick(self.numbers),
                    }
                ],
                0.05,
            )

        text_pools = {
            "source": (
                ["day_sheet"]
                if order_id.startswith("OLD")
                else [
                    "chat",
                    "chat",
                    "legacy",
                    "warehouse",
                    "marketplace",
                    "Marketplace B",
                ]
            ),
            "channel": [
                "Shopee",
                " Lazada ",
                "Facebook Main",
                "LINE",
                "unknown",
                "unknown",
                "CRM",
            ],
            "source_channel": [
                "",
                " ",
                "",
                "Facebook",
                "Shopee",
                "Tiktok  Shop",
                "Call",
                "Fair",
            ],
            "lead_intro": [*INTROS, " ", " "],
            "page_key": ["fb_main", "ig", "line_main", "none", ""],
            "team": [
                "admin",
                "Admin",
                "CRM",
                "telesales",
                " crm",
                "ADM\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}N",
            ],
            "owner": STAFF,
            "payment_method": ["cod", "transfer", "marketplace", "COD"],
            "customer_key": [
                "0812345678",
                "0812345678",
                "021234567",
                *(f"08000000{n:02d}" for n in range(12)),
            ],
            "phone_clean": [*PHONES, *(f"08000000{n:02d}" for n in range(12))],
            "name_raw": NAMES,
            "address": ADDRESSES,
            "province": [" วีเคนคร", "รินนาบุรี", " "],
            "postcode": ["10100", ""],
            "mc_order_no": [*self.numbers, *[""] * 60],
            "tracking_no": ["N/A", *(f"T{n}" for n in range(150))],
            "data_state": [*["raw"] * 9, "pre_reconciled"],
            "loaded_from": ["earlier.xlsx"],
        }
        value_pools = {
            "order_date": DAYS,
            "amount_inc_vat": AMOUNTS,
            "amount_ex_vat": AMOUNTS,
            "cancel_gross": [None, 90],
        }
        value_pools |= {
            "is_free": [False, False, True],
            "is_cancelled": [*[False] * 5, True],
            "external_ids": [self.some(make_external_id, 2)],
        }
        return (
            {"order_id": order_id}
            | {name: self.pick(pool) for name, pool in text_pools.items()}
            | {name: self.value(pool) for name, pool in value_pools.items()}
        )

    def line(self, item_id):
        value_pools = {
            "order_id": self.ids,
            "line_seq": [0, 1, 2],
            "qty": [1, 1, 1, 2, 0, -1, 0.1, 0.5, 2.5, -0.4, float("nan"), float("inf")],
        }
        value_pools |= {
            "discount": [0, 0, 5],
            "amount_ex_vat": [*AMOUNTS, 50, 150],
            "amount_inc_vat": AMOUNTS,
        }
        text_pools = {
            "sku": SKUS,
            "product": ["Tea", "Tea Plus", "Balm", "bill discount"],
            "product_raw": PRODUCTS,
        }
        return (
            {"item_id": item_id}
            | {name: self.value(pool) for name, pool in value_pools.items()}
            | {name: self.pick(pool) for name, pool in text_pools.items()}
        )

    def notice(self, cancel_key):
        row = {
            "cancel_key": cancel_key,
            "cancel_date": self.value(DAYS),
            "cancel_gross": self.value(AMOUNTS),
            "file_name": self.value(["list.xlsx"]),
        }
        row |= {
            "source": self.value(["manual", "manual", "manual", "warehouse"]),
            "channel": self.pick(["Shopee", "LINE", "Fair"], 0.5),
        }
        row |= {
            "phone": self.pick(
                ["812345678", *(f"8000000{n:02d}" for n in range(12))], 0.4
            ),
            "name": self.pick(["adaquill", "évanoor", "bo"], 0.6),
        }
        row |= {
            "shop_no": self.pick([*self.ids[:9], "pk-1", "gs-2", "3"], 0.7),
            "chan_no": self.pick(self.numbers, 0.85),
            "mc_no": self.pick(self.numbers, 0.8),
        }
        row |= {
            "order_id": self.value(self.ids[::4], 0.7),
            "confirmed_by": self.pick(["auto", "auto", "Kite Vale"], 0.3),
        }
        return row | {
            "match_status": self.value(["matched", "unmatched"]),
            "match_method": self.pick(["phone"], 0.5),
            "first_seen_at": "2026-09-01",
        }

    def figure(self):
        kind = self.random.choice(
            [*["target"] * 6, "settlement", "settlement", "factor", "override"]
        )
        refs_by_kind = {
            "target": ["__TOTAL__", "__TOTAL__", "unassigned", *BUCKETS],
            "settlement": self.numbers,
            "factor": ["Shopee|2026-05", "Tiktok Shop|2026-05", "Lazada|2026-06"],
            "override": self.ids,
        }
        amounts = [0.9, 1, 0] if kind == "factor" else [*AMOUNTS, 600, 600, 900]
        return {
            "kind": kind,
            "ref": self.random.choice(refs_by_kind[kind]),
            "report_date": self.value(DAYS[:-1]),
            "amount": self.value(amounts),
        }

    def issues(self):
        rules = [
            "missing_customer",
            "unknown_channel",
            "missing_sku",
            "missing_order_date",
            "sales_report_gap",
            "retired_rule",
        ]
        keys = self.random.sample(
            [(rule, entity) for rule in rules for entity in [*self.ids, *DAYS]], 400
        )
        return [
            {
                "rule": rule,
                "entity_id": entity,
                "entity_date": self.pick([*DAYS, "2026-06"]),
                "seen_count": 3,
                "last_run_id": self.value([5, 7]),
            }
            | {
                "scope": self.pick(["current", "current", "historical"]),
                "status_note": self.pick(['said "no",\nthen left', " padded "]),
            }
            | {
                "status": self.random.choice(
                    ["NEW", "NEW", "REVIEWED", "IGNORED", "RESOLVED", "new"]
                )
            }
            for rule, entity in keys
        ]

    def files(self):
        pii_samples = [
            *(
                "0812345678 66812345678 081-234-5678 1234567890123",
                "a@b.co.x@y.org",
                "EXAMPLE.COM " + "." * 33 + "0899999999 0899999999",
            ),
            *(
                "\N{GRINNING FACE} Line  ID：@ada_q",
                "ส***จ",
                "éZX123456789TH _ZX123456789TH",
                "Ada Quill",
                "Kite Vale",
                *ADDRESSES,
            ),
        ]
        malformed_json = [
            b"",
            b"[NaN]",
            b"[1] 2",
            b'["\xff 0812345678"]',
            b"\xef\xbb\xbf[]",
            b'{"format":"table","cols":["a"],"rows":[[1,2]]}',
        ]
        valid_json = [
            "[]",
            '{"a":1,"a":2}',
            '{"format":"table","cols":["owner"],"rows":[["Kite Vale"]]}',
        ]
        yield (
            "lists",
            "a.txt",
            "\N{ZERO WIDTH NO-BREAK SPACE}# 021234567\r +66812345678;x\n  # 0800000001\n800000002,0800000003"
            + NBSP
            + "08000",
        )
        yield "publish/extra", "notes.txt", " | ".join(pii_samples)
        for name in ("a.xlsx", "copy.XLSM", "~$a.xlsx", "notes.txt"):
            yield "inbox", name, build_workbook({"rota": [["Staff"]]})
        yield "inbox", "empty.xlsx", b""
        for build in range(12):
            for mart in [*MARTS[build == 0 :], "daily"]:
                pii_json = json.dumps(
                    [self.random.choice(pii_samples)], ensure_ascii=False
                )
                yield (
                    f"publish/{build}",
                    f"{mart}.json",
                    self.pick(
                        valid_json,
                        0.07,
                        [pii_json, pii_json, self.random.choice(malformed_json)],
                    ),
                )

    def tables(self):
        events = [
            {
                "event_id": n,
                "order_id": self.pick(self.ids),
                "event_date": self.value(DAYS[:3]),
                "added_at": "2026-09-01",
            }
            | {
                "status": self.pick(
                    ["delivered", "in_transit", "returned", "lost", "held", "Delivered"]
                )
            }
            for n in range(300)
        ]
        revenue_inputs = [self.figure() for _ in range(130)]
        tables = {
            "chat_rows": [
                row
                for batch in (2, 4, 6, 8)
                for row in export(batch, [self.chat_row() for _ in range(70)])
            ],
            "warehouse_rows": [
                row
                for batch in (1, 4, 5, 9)
                for row in export(
                    batch, sum((self.warehouse_rows() for _ in range(40)), [])
                )
            ],
            "sheet_rows": [
                row
                for batch, workbook in enumerate(self.workbooks(), start=1)
                for row in make_sheet_rows(batch, *workbook)
            ],
            "shop_files": make_shop_file_rows(list(self.files())),
            "shop_orders": [
                self.order(order_id) for order_id in self.random.sample(self.ids, 180)
            ],
            "order_lines": [self.line(item_id) for item_id in range(450)],
            "delivery_events": events + events[:20],
            "cancellations": [
                self.notice(key)
                for key in [
                    *self.numbers[:15],
                    *(f"MANUAL-CANCEL-{key}" for key in self.ids[:110]),
                ]
            ],
            "revenue_inputs": [
                {"input_id": n, **row} for n, row in enumerate(revenue_inputs)
            ],
            "order_flags": [
                {
                    "order_id": key,
                    "flag": self.pick(["is_free"], 0.2, ["vip"]),
                    "value": self.pick("01"),
                }
                for key in self.ids[::3]
            ],
            "issue_register": self.issues(),
        }
        return {
            name: self.random.sample(rows, len(rows)) for name, rows in tables.items()
        }


def write_messy_shop(folder, seed: int) -> str:
    return write_shop(folder, **MessyShopGenerator(seed).tables())
