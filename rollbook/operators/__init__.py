"""Skew-resistant DataFrame operators that stay parallel when one file or network accounts for most rows."""
