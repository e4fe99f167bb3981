"""Product analytics: sales, margins, market basket analysis and demand forecasting."""
