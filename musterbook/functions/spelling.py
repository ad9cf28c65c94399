"""Versioned normalization rules that define the canonical form of dimension text.

Leading and trailing spaces are always trimmed. Each rule set specifies which fields are normalized further.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql.functions import substring_index, trim

from musterbook.functions.text import Case, empty_as_null, set_case
from musterbook.model import FACTORY


@dataclass(frozen=True)
class Rules:
    """Normalization rules: the letter case of each field, and whether to truncate a city at its first slash."""

    cases: Mapping[str, Case] = field(default_factory=dict)
    cut_city: bool = False

    def also(self, cut_city: bool = False, **cases: Case) -> "Rules":
        """Return a copy with the given rules added or overridden."""
        return Rules({**self.cases, **cases}, self.cut_city or cut_city)

    def spell(self, name: str) -> Column:
        """Normalize column ``name`` to its canonical form. Blank factory attributes become null."""
        text = (
            substring_index(name, "/", 1) if name == "city" and self.cut_city else name
        )
        normalized = set_case(trim(text), self.cases.get(name, "keep"))
        return empty_as_null(normalized) if name in FACTORY.attributes else normalized

    def spell_all(self, *names: str) -> dict[str, Column]:
        """Map each column name to its normalized expression, for use with ``withColumns``."""
        return {name: self.spell(name) for name in names}


TRIM_RULES = Rules()
NAME_RULES = TRIM_RULES.also(factory_name="upper")
SITE_RULES = NAME_RULES.also(
    address="lower", city="upper", state="lower", country="upper", cut_city=True
)
CURRENT_RULES = SITE_RULES.also(
    region="upper",
    product_type="lower",
    factory_type="upper",
    supplier_group="upper",
    brand="upper",
    event="lower",
)
RULE_VERSIONS = {1: TRIM_RULES, 2: NAME_RULES, 3: SITE_RULES, 4: CURRENT_RULES}
