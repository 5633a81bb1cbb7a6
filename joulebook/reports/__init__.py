"""The five standard warehouse reports and the per-country metrics they are built from."""
