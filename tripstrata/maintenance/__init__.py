"""Repairs and targeted updates of stored tables that avoid a full refresh."""
