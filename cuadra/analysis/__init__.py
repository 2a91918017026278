"""Typed analyses that go beyond the printed reports: balances, exposure, ageing and turnaround."""
