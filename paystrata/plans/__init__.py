"""The warehouse models, from staging to the marts, and the pipelines that refresh them."""
