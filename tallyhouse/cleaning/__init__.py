"""Convert raw string-typed tables into typed, normalised and deduplicated clean tables."""

from tallyhouse.cleaning.cards import CARDS
from tallyhouse.cleaning.categories import CATEGORIES
from tallyhouse.cleaning.cleaner import Cleaner
from tallyhouse.cleaning.transactions import TRANSACTIONS
from tallyhouse.cleaning.users import CUSTOMERS, USERS

CLEANERS = (TRANSACTIONS, CARDS, USERS, CATEGORIES)

__all__ = [
    "CARDS",
    "CATEGORIES",
    "CLEANERS",
    "CUSTOMERS",
    "TRANSACTIONS",
    "USERS",
    "Cleaner",
]
