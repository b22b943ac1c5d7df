"""Tenant cost attribution by tag, shared warehouse allocation and principal mapping."""
