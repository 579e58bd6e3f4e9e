"""Each layer's business logic as DataFrame plans, and batch jobs that rebuild tables from them."""
