"""Streaming: the star schema and its reports kept current as files arrive."""
