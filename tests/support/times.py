"""Time text read in plain Python, to check the column expression against."""

import re
from datetime import datetime


def parse_timestamp_reference(text: str) -> datetime | None:
    found = re.fullmatch(r" *([^ T]+)(?:[ T](\d\d?):(\d\d)(?::(\d\d))?)? *", text)
    if not found:
        return None
    if re.fullmatch(r"\d{4}-\d\d-\d\d", found[1]):
        day = found[1].split("-")
    elif re.fullmatch(r"\d\d?([./-])\d\d?\1\d{4}", found[1]):
        day = re.split(r"\D", found[1])[::-1]
    else:
        return None
    try:
        return datetime(
            *map(int, day), *(int(part or 0) for part in found.groups()[1:])
        )
    except ValueError:
        return None
