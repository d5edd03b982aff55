"""The site's business rules and analytics as DataFrame transformations.

Operators never use storage paths or the system clock: time-dependent ones take an ``as_of``.
"""
