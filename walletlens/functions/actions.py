"""Predicates on the ``action_name`` column. Matching is case-sensitive: ``Deposit`` is not ``deposit``."""

from __future__ import annotations

from walletlens.domain import ACTIONS


def is_action(*actions: str) -> str:
    names = ", ".join(f"'{action}'" for action in actions)
    return f"action_name IN ({names})"


def for_action(action: str, value: str) -> str:
    """Return ``value`` for rows with the given action and null otherwise, so that aggregates skip other rows."""
    return f"IF({is_action(action)}, {value}, NULL)"


def action_group() -> str:
    """Return the action name if it is in `ACTIONS`, otherwise ``other``."""
    return f"IF({is_action(*ACTIONS)}, action_name, 'other')"
