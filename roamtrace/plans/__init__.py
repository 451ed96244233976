"""DataFrame plans for the pipeline stages that turn raw log lines into visits."""
