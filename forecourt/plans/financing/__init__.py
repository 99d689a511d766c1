"""Financing domain: credit leads, partner agencies, commissions, documents and the assistant."""
