"""Validators for ASCII-only report stores and mail relays, for use with `jobs.delivery.Services`."""

import re
import sys

from pyspark import cloudpickle

# Pickle these functions by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def check_file_name(entry: dict) -> None:
    """Raise ValueError if the report's file name is not ASCII, as a plain download header requires."""
    if not entry["file_name"].isascii():
        raise ValueError(f"the file name {entry['file_name']!r} is not ASCII")


def check_recipient(message: dict) -> None:
    """Raise ValueError unless the recipient address contains an '@' and only visible ASCII characters."""
    if "@" not in message["to_email"] or not re.fullmatch(
        "[!-~]+", message["to_email"]
    ):
        raise ValueError(f"{message['to_email']!r} is not a deliverable address")
