"""The payment feed (pay and unpay actions on bills) as Structured Streaming queries."""
