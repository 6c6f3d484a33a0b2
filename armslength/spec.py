"""Experiment configuration: column roles and decision thresholds."""

from dataclasses import dataclass

DEFAULT_SEED = 42


@dataclass(frozen=True)
class ExperimentSpec:
    """Column roles and decision thresholds. The defaults describe a loan outreach experiment.

    ``primary`` (higher is better) and ``guardrail`` (lower is better) are 0/1 metric columns.
    The treatment guardrail rate may be at most ``guardrail_ratio`` times the control rate.
    """

    unit: str = "borrower_id"
    arm: str = "experiment_group"
    control: str = "control"
    treatment: str = "treatment"
    primary: str = "payment_made_flag"
    guardrail: str = "rolled_to_severe"
    value: str = "effective_recovery"
    critical_z: float = 1.96
    guardrail_ratio: float = 1.05

    @property
    def arms(self) -> tuple[str, str]:
        return self.control, self.treatment


OUTREACH_SPEC = ExperimentSpec()
