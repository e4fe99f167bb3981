"""The business parameters of a run."""

from dataclasses import asdict, dataclass
from datetime import date
from decimal import Decimal
from typing import Any

HALO_LAGS = (3, 5, 7)


class InvalidSettingsError(ValueError):
    """Raised when run parameters are invalid or incompatible with stored data."""


@dataclass(frozen=True)
class Settings:
    """Parameters that affect the contents of the report tables.

    Attributes:
        tax_rate: Sales tax included in every price.
        run_date: Reference date for determining whether an ad is active. The default is fixed for
            reproducibility; the CLI passes today's date.
        halo_lags: Days between ad spend and the marketplace revenue it is compared with.
        strict: Fail core model builds on malformed raw values instead of treating them as missing.
    """

    tax_rate: Decimal = Decimal("0.16")
    run_date: date = date(2026, 1, 1)
    halo_lags: tuple[int, ...] = HALO_LAGS
    strict: bool = False

    def __post_init__(self) -> None:
        # Convert via str to avoid floating-point representation error in a rate such as 0.16.
        object.__setattr__(self, "tax_rate", Decimal(str(self.tax_rate)).normalize())
        if self.tax_rate < 0:
            raise InvalidSettingsError(
                f"the tax rate cannot be negative: {self.tax_rate}"
            )

    def to_record(self) -> dict[str, Any]:
        """Return the settings as a JSON-serializable dict."""
        return asdict(self) | {
            "tax_rate": str(self.tax_rate),
            "run_date": str(self.run_date),
        }

    @classmethod
    def from_record(cls, record: dict[str, Any]) -> "Settings":
        """Deserialize settings from the output of `to_record`."""
        run_date = date.fromisoformat(record["run_date"])
        lags = tuple(record["halo_lags"])
        return cls(**record | {"run_date": run_date, "halo_lags": lags})


DEFAULT_SETTINGS = Settings()
