"""Lazy DataFrame transformations for reports and their downstream audits and analyses."""
