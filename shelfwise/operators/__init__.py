"""DataFrame-to-DataFrame operators: staging, marts, history and checks."""
