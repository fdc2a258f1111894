"""Generate a small, low-cardinality random dataset in which ties and edge cases are common.

All names, addresses, mail bodies and deliberately malformed strings and files are synthetic.
"""

from datetime import datetime, timedelta
from itertools import count
from random import Random

from tests.support.tables import (
    make_attachment,
    make_mailbox,
    make_message,
    make_page,
    make_saved_file,
)
from tests.support.workbooks import HEADER, build_workbook, build_export_grid, build_zip

# The archive spans 31 March 2024, when daylight saving time starts in the test session's time zone.
_FIRST_DAY = datetime(2024, 3, 22)
_NUM_DAYS = 12
_MAIL_DAY = datetime(2024, 3, 30)

_TIME_FORMATS = [
    "%d.%m.%Y %H:%M:%S",
    "%d/%m/%Y %H:%M",
    "%Y-%m-%dT%H:%M:%S",
    " %d-%m-%Y %H:%M ",
]
_EDGE_CASE_TIMES = [
    None,
    "",
    "soon",
    "31.02.2024",
    "03/25/2024",
    "14.03.24",
    "1.4.2024 24:00",
]
_EDGE_CASE_TIMES += [
    "31.3.2024 2:30",
    "1.4.2024",
    "31.12.9999 23:59:59",
    "01.01.1899",
    "1.4.2024\n",
]
_COLUMN_VALUE_CHOICES = {
    "line_id": [None, "0000000", *(f"00{line}" for line in range(40))],
    "ticket_status": [None, "", "New", "null", "\\N"],
    "category": [None, "No signal", "No signal", "Slow", "slow "],
    "group_id": [None] * 14 + ["", " ", "-", *(f"G{outage}" for outage in range(7))],
    "group_class": [None, "Cable", "Power <48V>", "A & B"],
    "classification": [
        None,
        "Fibre",
        "FIBRE",
        "Copper",
        "ВКУПНО",
        " вкупно\t",
        "\xa0Fibre",
        "",
    ],
    "region": [
        None,
        "",
        "Б",
        "Б",
        "Б",
        "Б",
        "Ј",
        "Б 2",
        "Б - Вкупно",
        "ВКУПНО",
        "\U0001f5fa",
        "ｚ",
    ],
    "last_remark": [
        None,
        "",
        " a, b ",
        'say "hi"\\',
        "one\r\ntwo\rthree\n",
        "=1+1",
        '""',
        "#\t",
    ],
    "technician": [None, "", "Crew 1", "Crew 1", "Crew 1", "crew 1", "<b>7</b>"],
    "order_status": [None, "OPEN", "OPEN", "OPEN", "ОТКАЖАН", "Откажан"],
    "queue": [None, "ssod", "SSOD ", "FIELD", *["CSOD"] * 3, *["SSOD"] * 9],
}
_MALFORMED_BODIES = [
    None,
    "",
    "{}",
    "[]",
    "null",
    "<html>",
    '{"value": [{"id": "m',
    '{"value": 3}',
]
_MALFORMED_BODIES += [
    '{"value": []} extra',
    '{"error": {"code": "Busy"}}',
    '{"error": "down"}',
]
_MALFORMED_BODIES += ['{"error": null}', "{'value': []}", '[{"value": []}]']
_INVALID_BASE64 = [
    "!!!!",
    "Q",
    "QQ=",
    "QQ==QQ==",
    "QU\fJD",
    "QUJD\r\nQQ==\n",
    "QQ",
    " ",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    ticket_rows = [
        row
        for mailbox_id in (1, 2, 3, 9)
        for row in _generate_mailbox_history(rng, mailbox_id)
    ]
    contents = _generate_file_contents(rng)
    snapshot_keys = sorted({(row["mailbox_id"], row["as_of"]) for row in ticket_rows})[
        :3
    ]
    snapshot_keys += [(1, _FIRST_DAY + timedelta(_NUM_DAYS)), (4, _FIRST_DAY)]
    files = [
        make_saved_file(
            file_id,
            content,
            **dict(zip(["mailbox_id", "as_of"], rng.choice(snapshot_keys))),
        )
        for file_id, content in enumerate(contents * 2)
    ]
    address_book = '{"a.b": "old@example.com", "a.b": "New@example.com", "c": "c@example.com", "d": null}'
    aliases_by_mailbox = {
        1: ["c", "a.b", "c"],
        2: ["c"],
        3: ["c", "C", "d", None],
        4: ["c"],
        9: ["c"],
    }
    return {
        "ticket_rows": rng.sample(ticket_rows, len(ticket_rows)),
        "workbook_files": files,
        "mailboxes": [
            *(make_mailbox(mailbox_id, address_book) for mailbox_id in (1, 2, 3, 5)),
            make_mailbox(4, address_book[:-9]),
        ],
        "subscriptions": [
            {"mailbox_id": mailbox_id, "list_pos": 10 - index, "alias": alias}
            for mailbox_id, aliases in aliases_by_mailbox.items()
            for index, alias in enumerate(aliases)
        ],
        "stored_downloads": [
            {"url": f"u{n}", "content": c} for n, c in enumerate(contents)
        ],
        **_generate_mail_tables(rng, contents),
    }


def _random_timestamp_text(rng: Random, timestamp: datetime) -> str | None:
    if rng.random() < 0.12:
        return rng.choice(_EDGE_CASE_TIMES)
    return timestamp.strftime(rng.choice(_TIME_FORMATS))


def _generate_ticket(rng: Random, ticket_id: str | None, as_of: datetime) -> dict:
    cutoff = as_of.replace(hour=16, minute=0) + timedelta(days=1)
    deadlines = [as_of, cutoff, cutoff + timedelta(minutes=1)]
    deadlines += [
        as_of + timedelta(hours=offset) for offset in (-168, -24, -1, 1, 24, 60)
    ]
    reported_at = as_of - timedelta(
        minutes=rng.choice([0, 30, 60, 61, 120, 180, 720 * 60])
    )
    return {
        "ticket_id": ticket_id,
        "deadline": _random_timestamp_text(rng, rng.choice(deadlines)),
        "reported_at": _random_timestamp_text(rng, reported_at),
        **{name: rng.choice(values) for name, values in _COLUMN_VALUE_CHOICES.items()},
    }


def _generate_mailbox_history(rng: Random, mailbox_id: int) -> list[dict]:
    rows, tickets, ticket_ids = [], [], count()
    for day in range(_NUM_DAYS):
        for hour in rng.choice([[10]] * 7 + [[], [0, 16], [2.5, 10]]):
            as_of = _FIRST_DAY + timedelta(days=day, hours=hour)
            tickets = [ticket for ticket in tickets if rng.random() < 0.7]
            for ticket in tickets:
                field = rng.choice(
                    ["deadline", "queue", "queue", *_COLUMN_VALUE_CHOICES]
                )
                if rng.random() < 0.5:
                    ticket[field] = _generate_ticket(rng, None, as_of)[field]
            arrivals = range(rng.choice([2, 4, 6, 6, 50]))
            tickets += [
                _generate_ticket(rng, str(next(ticket_ids)), as_of) for _ in arrivals
            ]

            snapshot = [ticket for ticket in tickets if rng.random() < 0.9]
            snapshot += rng.sample(tickets, 2)
            snapshot.append(
                _generate_ticket(rng, rng.choice(tickets)["ticket_id"], as_of)
            )
            snapshot.append(_generate_ticket(rng, None, as_of))
            if rng.random() < 0.06:
                snapshot = [{"line_id": "End of list"}]
            for row_no, ticket in zip(
                rng.sample(range(-5, 500), len(snapshot)), snapshot
            ):
                landed_at = as_of + timedelta(
                    hours=rng.choice([-1, 0, 0, 0, 24, 49.001])
                )
                row_key = {"mailbox_id": mailbox_id, "as_of": as_of, "row_no": row_no}
                rows.append({**ticket, **row_key, "landed_at": landed_at})
    return rows


def _generate_file_contents(rng: Random) -> list[bytes | None]:
    def generate_workbook(num_rows: int, header: list[str | None]) -> bytes:
        tickets = [
            _generate_ticket(rng, str(n % 9), _FIRST_DAY) for n in range(num_rows)
        ]
        for ticket in tickets[::3]:
            ticket["deadline"] = _FIRST_DAY + timedelta(
                hours=rng.randrange(300), seconds=1
            )
        sheets = {
            "Faults": build_export_grid(*tickets[:2], {}, *tickets[2:], header=header),
            "Инфо": {
                1: ["Key", None],
                2: ["rows", num_rows, "N/A"],
                5: [None, _FIRST_DAY],
            },
        }
        return build_workbook(
            sheets, shared=num_rows % 2 == 0, from_1904=num_rows % 3 == 0
        )

    valid = [generate_workbook(num_rows, HEADER) for num_rows in (0, 12, 15, 20)]
    drifted = [
        generate_workbook(7, ["Класификација", *HEADER]),
        generate_workbook(8, HEADER[::-1]),
    ]
    drifted.append(generate_workbook(9, [*HEADER[:15], None, *HEADER[16:]]))
    corrupt = [
        None,
        b"",
        b"<html>",
        valid[1][:-40],
        build_zip({"notice.xml": "<notice/>"}),
    ]
    return [
        *valid,
        *drifted,
        generate_workbook(5, HEADER[:-1]),
        generate_workbook(4, []),
        *corrupt,
    ]


def _generate_mail_tables(
    rng: Random, contents: list[bytes | None]
) -> dict[str, list[dict]]:
    def random_timestamp() -> datetime:
        return _MAIL_DAY + timedelta(hours=3 * rng.randrange(24))

    def generate_message(message_id: str) -> dict:
        edge_cases = [
            {"subject": None},
            {"from": None},
            {"from": {}},
            {"hasAttachments": None},
        ]
        edge_cases += [{"receivedDateTime": "2024-02-30T10:00:00Z"}, {"id": None}]
        overrides = rng.choice([{}] * 8 + [{"subject": "Lunch"}] * 8 + edge_cases)
        return make_message(message_id, random_timestamp(), **overrides)

    def generate_attachment() -> dict:
        name = rng.choice([None, "a.xlsx", "a.xlsx", "B.XLS", "c.pdf", "d.xlsx "])
        url = f"u{rng.randrange(len(contents) + 3)}"
        attachment = make_attachment(
            name, rng.choice([*contents, *contents[:4] * 3, None, None]), url
        )
        edge_cases = [
            {"@odata.type": None},
            {"contentBytes": rng.choice(_INVALID_BASE64)},
        ]
        return {**attachment, **rng.choice([{}] * 5 + edge_cases)}

    def generate_page_rows(entries: list[dict], **columns: object) -> list[dict]:
        body = entries if rng.random() < 0.8 else rng.choice(_MALFORMED_BODIES)
        fetched_utc = random_timestamp() + timedelta(seconds=rng.choice([0, 0, 0.75]))
        return [
            make_page(next(page_ids), body, fetched_utc=fetched_utc, **columns)
        ] * rng.choice([1, 2])

    page_ids = count()
    message_counts = {1: 130, 2: 30, 3: 12, 5: 6, 9: 4}
    tables = {"report_runs": [], "message_pages": [], "attachment_pages": []}
    for mailbox_id, num_messages in message_counts.items():
        message_ids = [f"{rng.choice('mM')}{number}" for number in range(num_messages)]
        for _ in range(num_messages // 2):
            entries = [
                generate_message(rng.choice(message_ids))
                for _ in range(rng.randrange(9))
            ]
            tables["message_pages"] += generate_page_rows(
                entries, mailbox_id=mailbox_id
            )
        for message_id in rng.choices(message_ids, k=2 * num_messages):
            entries = [generate_attachment() for _ in range(rng.randrange(4))]
            tables["attachment_pages"] += generate_page_rows(
                entries, mailbox_id=mailbox_id, message_id=message_id
            )
        for started_utc in (random_timestamp() for _ in range(14)):
            run_id = len(tables["report_runs"])
            as_of = started_utc + timedelta(hours=5)
            tables["report_runs"].append(
                {
                    "run_id": run_id,
                    "mailbox_id": mailbox_id,
                    "started_utc": started_utc,
                    "as_of": as_of,
                }
            )
    return tables
