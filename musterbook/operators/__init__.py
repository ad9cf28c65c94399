"""DataFrame transformations used to compose load and cleanup jobs."""
