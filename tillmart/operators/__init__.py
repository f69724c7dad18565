"""DataFrame transformations that turn raw daily reports into metrics and a weekly star schema."""
