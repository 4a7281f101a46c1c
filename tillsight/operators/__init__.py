"""Reusable DataFrame transformations. Monetary amounts remain exact decimals throughout."""
