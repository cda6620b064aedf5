"""Jobs that turn a raw crawl into training text for language models."""
