"""Small adversarial input tables: one hot key, tied and late timestamps, nulls, extreme values and malformed lines.

All content, including the malformed lines, is synthetic test data.
"""

from __future__ import annotations

import json
import random
import struct
from datetime import UTC, datetime, timedelta
from decimal import Decimal

import pyarrow as pa

LEAST, GREATEST = -(2**63), 2**63 - 1
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
SPAN = timedelta(seconds=90)

BEHAVIORS = ["pv", "pv", "cart", "fav", "buy", "buy", "BUY", ""]
SPACED_TEXTS = ["", " ", "a b", " lead", "trail  ", "tab\tbed"]
TEXTS = [
    *SPACED_TEXTS,
    "ÉTÉ d'été",
    "Wordy_words 42",
    'quo"te',
    "pi|pe",
    "台灯 🙂",
    "\\N",
]
HUGE_AMOUNT = Decimal("9999999999999999.99")
SHORT_RULE = (
    "{ruleId},({state}),({names}),({aggregateFieldName}),({aggregatorFunctionType}),"
    "({symbol}),({limit}),{windowMinutes}"
)
