"""The eight climate aid and climate finance output tables and their intermediate datasets."""
