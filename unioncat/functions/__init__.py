"""Column expressions: MARC field access, match keys, identifiers, filing keys.

Every helper returns a native Spark ``Column``; nothing here runs Python per row.
"""
